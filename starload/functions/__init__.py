"""Column expressions: text cleaning, missing values, time conversion, id parsing."""
