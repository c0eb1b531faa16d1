"""Operators on texts, compared with plain brute-force versions on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import string

import pytest

from starload.session import materialize
from starload.llm import byte_pairs, leaks, passages, quality, secrets, token_files
from starload.llm.word_cache import SPLIT

ODD = [None, "", "  \n ", "one", "One two\tthree", "one  two three", "é　漢 x", "a" * 5000, " ".join(["la"] * 300)]


@pytest.fixture(scope="module")
def corpus(spark):
    """Texts with copies, near copies and shared passages, odd ones first; one column clashes."""
    rng = random.Random(5)
    words = [f"w{k}" for k in range(400)]
    say = lambda n: [rng.choice(words) for _ in range(n)]
    shared, texts = say(70), list(ODD)
    for k in range(60):
        text = say(rng.randint(3, 160))
        if k % 4 == 0:
            text[5:5] = shared
        texts.append(" ".join(text))
        if k % 3 == 0:
            text[rng.randrange(len(text))] = "changed"
            texts += [" ".join(text), texts[-1]]
    rows = [(3 * k + 1, t, "clash", k) for k, t in enumerate(texts)]
    rng.shuffle(rows)
    return spark.createDataFrame(rows, "doc_id long, text string, label string, n long").repartition(5), rows


def words_of(text):
    return (text or "").encode().split()


def test_repeated_passages_match_brute_force(corpus):
    docs, rows = corpus
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in passages.remove_repeated_passages(docs, 50).collect()}
    first = {}
    for doc_id, text, *_ in sorted(rows):
        w = words_of(text)
        for k in range(len(w) - 49):
            first.setdefault(tuple(w[k:k + 50]), doc_id)
    for doc_id, text, *_ in rows:
        w = words_of(text)
        gone = {j for k in range(len(w) - 49) if first[tuple(w[k:k + 50])] < doc_id for j in range(k, k + 50)}
        kept = b" ".join(x for k, x in enumerate(w) if k not in gone).decode()
        assert got[doc_id] == (len(w), len(gone), kept)
    assert sum(n for _, n, _ in got.values()) > 500


def test_tokens_equal_the_reference_library_and_decode(corpus):
    tiktoken = pytest.importorskip("tiktoken")
    docs, rows = corpus
    ranks = byte_pairs.read_ranks()
    coder = byte_pairs.BytePairs(ranks)
    known = tiktoken.Encoding("known", pat_str=SPLIT, mergeable_ranks=coder.ranks, special_tokens={})
    rng = random.Random(3)
    texts = [t or "" for _, t, *_ in rows] + ["".join(rng.choice("ab \n\t'é漢1.") for _ in range(80)) for _ in range(300)]
    ids, counts = coder.words.encode(texts)
    assert ids.tolist() == [i for t in texts for i in known.encode_ordinary(t)]
    assert counts.tolist() == [len(known.encode_ordinary(t)) for t in texts]
    out = docs.select("text", byte_pairs.encode("text", ranks).alias("ids"))
    assert all(bytes(r.b).decode() == (r.text or "") for r in out.select("text", byte_pairs.decode("ids", ranks).alias("b")).collect())
    with pytest.raises(ValueError):
        coder.decode(ids[:1] + 10 ** 6)


def test_token_files_return_every_document_in_order(corpus, scratch_dir):
    tokenizers = pytest.importorskip("tokenizers")
    docs, rows = corpus
    definition = token_files.read_definition()
    files = token_files.write_tokens(docs, f"file://{scratch_dir}/tokens", definition, length=64)
    got = [(r.doc_id, r.start, r.n_tokens) for r in token_files.read_documents(files).orderBy("start").collect()]
    plain, want, start = tokenizers.Tokenizer.from_str(definition), [], 0
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        n = len(plain.encode(text or "", add_special_tokens=False).ids) + 1
        want.append((doc_id, start, n))
        start += n
    assert got == want


def test_leaks_survive_replaced_words(spark):
    item = [f"b{k}" for k in range(20)]
    changed = [w if k % 7 else "other" for k, w in enumerate(item)]
    docs = spark.createDataFrame([(1, "x y " + " ".join(item).upper() + " z"), (2, " ".join(changed)), (3, " ".join(item[:8])),
                                  (4, None), (5, ""), (6, "nothing of it " * 20)], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short")], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.n_words, r.n_equal) for r in leaks.find_leaks(docs, items).collect()}
    assert got == {(1, 7, 20, 20), (2, 7, 20, 17)}


def test_short_items_must_occur_unchanged(spark):
    docs = spark.createDataFrame([(1, "so One two three  four five six seven it is"), (2, "one two three four five six eight"),
                                  (3, "three words here"), (4, "more than three words here"), (5, "a b c d"), (None, "a b c d")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(1, "one two three four five six seven"), (2, "Three words here"), (3, "a b c d"), (4, "a b c d")],
                                  "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.n_words, r.n_equal) for r in leaks.find_leaks(docs, items).collect()}
    assert got == {(1, 1, 7, 7), (3, 2, 3, 3), (5, 3, 4, 4), (5, 4, 4, 4)}


def test_leaks_are_the_same_without_broadcasts_and_seeds_carry_no_text(spark, monkeypatch):
    plans = []

    def shuffled(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return materialize(df)

    item = " ".join(f"b{k}" for k in range(20))
    docs = spark.createDataFrame([(k, f"d{k} " * 30 + (item if k % 3 else "")) for k in range(30)], "doc_id long, text string")
    items = spark.createDataFrame([(7, item)], "item_id long, text string")
    monkeypatch.setattr(leaks, "broadcast_if_small", shuffled)
    assert {r.doc_id for r in leaks.find_leaks(docs, items).collect()} == {k for k in range(30) if k % 3}
    join = next(line for line in plans[2].splitlines() if "Join" in line)
    below = plans[2][plans[2].index(join):].splitlines()[1]                  # what the documents bring to the join
    assert "seed" in below and "codes" not in below and "text" not in below


def test_leaks_of_parts_and_of_shifted_copies(spark):
    item = [f"b{k}" for k in range(59)]
    short = [f"s{k}" for k in range(16)]
    around = lambda words: "some text before " + " ".join(words) + " and some text after it"
    docs = spark.createDataFrame([
        (1, around(item[10:40])), (2, around(item[:30] + ["inserted"] + item[30:])), (3, around(item[:29] + item[30:])),
        (4, around(short[:8] + ["inserted"] + short[8:])), (5, around(item[20:28])),
        (6, around(short[:8] + ["far"] * 200 + short[8:]))], "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(short))], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.n_words, r.n_equal) for r in leaks.find_leaks(docs, items).collect()}
    assert got == {(1, 1, 59, 30), (2, 1, 59, 59), (3, 1, 59, 58), (4, 2, 16, 16)}


def test_leaks_are_recalled_with_up_to_two_fifths_of_the_words_replaced(spark):
    rng = random.Random(9)
    items, docs = [], []
    for k in range(900):
        n, share = (16, 20, 59)[k % 3], (0.1, 0.25, 0.4)[k // 3 % 3]
        item = [f"i{k}w{j}" for j in range(n)]
        gone = set(range(3, n, 4)) if k % 10 == 0 else set(rng.sample(range(n), int(share * n)))
        items.append((k, " ".join(item)))
        docs.append((k, "before it " + " ".join("other" if j in gone else w for j, w in enumerate(item)), n - len(gone)))
    found = leaks.find_leaks(spark.createDataFrame(docs, "doc_id long, text string, n long"),
                             spark.createDataFrame(items, "item_id long, text string")).collect()
    want = {(k, k) for k, _, same in docs if same >= 0.6 * len(items[k][1].split())}
    got = {(r.doc_id, r.item_id) for r in found}
    assert len(want) == 900 and got <= want
    assert {(k, k) for k in range(0, 900, 10)} <= got          # every fourth word replaced
    assert len(got) >= 0.995 * len(want)


def test_secrets_and_masks(spark):
    # All credentials here are made up for the test.
    key, random_key = "AKIA" + "ABCD1234" * 2, "q7Zp2LxV9tRb4KmW8sYd3NfG"
    text = f"é password: 'hunter2hunter2' then {key} and {'0a1b2c3d' * 4} or {random_key}."
    kinds = [(k, text[a:b]) for k, a, b in secrets.secret_spans(text)]
    assert ("assign", "password: 'hunter2hunter2") in kinds and ("access", key) in kinds
    assert ("hex", "0a1b2c3d" * 4) in kinds and ("entropy", random_key) in kinds
    assert not secrets.secret_spans("token: short, 123e4567-e89b-12d3-a456-426614174000 plainwordswithoutanydigits")
    df = spark.createDataFrame([(text,), (None,), ("",), ("clean",)], "text string")
    masked = [r[0] for r in df.select(secrets.mask_secrets("text")).collect()]
    assert masked[1:] == [None, "", "clean"] and key not in masked[0] and random_key not in masked[0]


def test_random_keys_with_slashes_are_no_paths():
    # All keys and addresses here are made up for the test.
    rng = random.Random(4)
    keys = ["".join(rng.choice(string.ascii_letters + string.digits + "+/") for _ in range(40)) for _ in range(3000)]
    assert sum(not secrets.secret_spans(f"aws_secret_access_key = {k}") for k in keys) <= 0.005 * len(keys)
    hook = "https://hooks.test/services/incoming/q7Zp2LxV9tRb4KmW8sYd3NfG"
    assert [hook[a:b] for _, a, b in secrets.secret_spans(hook)] == ["q7Zp2LxV9tRb4KmW8sYd3NfG"]
    for path in ("/usr/lib/x86_64-linux-gnu/libpython3/site-packages", "blog/2024/01/15/how-to-do-5-things-in-2024/",
                 "files/123e4567-e89b-12d3-a456-426614174000/raw", "home/user1/my-App_v2/MainWindowController2/index"):
        assert not secrets.secret_spans(path)


def test_harmless_parts_and_letters_alone_hide_no_keys():
    # All keys are made up for the test.
    text = "q7Zp2LxV9tRb4KmW8sYd3NfGexample9Qw"
    assert [text[a:b] for _, a, b in secrets.secret_spans(text)] == ["q7Zp2LxV9tRb4KmW8sYd3NfG"]
    text = "qZpLxVtRbKmWsYdNfGhJ"
    assert [text[a:b] for _, a, b in secrets.secret_spans(text)] == [text]
    for plain in ("AbstractSingletonProxyFactoryBean", "category=electronics/shipping", "counterrevolutionaries",
                  "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", "id=123e4567-e89b-12d3-a456-426614174000"):
        assert not secrets.secret_spans(plain)


def test_quality_on_held_out_text(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choice(["ta", "ri", "mo", "ven", "sul"]) for _ in range(3))
    rows = [(k, " ".join(word() + ("" if k % 3 else "$$$") for _ in range(60)), int(k % 3 > 0)) for k in range(400)]
    df = spark.createDataFrame(rows + [(900, None, 1), (901, "", 0)], "doc_id long, text string, quality int")
    model = quality.fit_quality(df, df.where("doc_id < 300 OR doc_id > 800"), examples=100)
    got = df.select("doc_id", "quality", quality.quality_score("text", model).alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in got)
    held = [r for r in got if 300 <= r.doc_id < 800]
    assert sum((r.score >= 0.5) == r.quality for r in held) >= 0.98 * len(held)
