"""starload: a Spark-native loader and analytics library for a music-streaming star schema.

Raw listening-log events and song-catalog records become five tables (songplays, users,
songs, artists, time); reports, audits and approximate analytics run on top of them.
Everything is expressed with DataFrame and SQL operators so that Catalyst plans the work.
"""
