"""Operators that judge documents one by one. All texts, names, numbers and addresses are
made up for the tests."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.llm.language import Compressors, identify_language, learn_dictionaries
from quarry.llm.pack import SEQUENCE_TOKENS, Encoder, pack, plan, read_ranks
from quarry.llm.personal_data import find_personal_data, mask_personal_data
from quarry.llm.queries import ids_crc32
from quarry.llm.toxicity import Lexicon, Matcher, fold, learn_lexicon
from quarry.llm.url_filter import ALLOW, BLOCK, RuleTrie, judge_urls

SCHEMA = "doc_id long, text string"


def luhn(digits):
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    digits = lambda s: re.sub("[^0-9]", "", s)
    kinds = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(x) <= 255 for x in s.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(digits(s)) <= 19 and luhn(digits(s))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(digits(s)) <= 15)]
    return [(k, m.start(), m.end()) for k, p, check in kinds for m in re.finditer(p, text or "") if check(m.group())]


def test_personal_data_is_where_plain_patterns_find_it(spark):
    rng = random.Random(5)
    signs = "0123456789" * 3 + "  --..@@++()aZ_é😀\n"
    docs = [(i, "".join(rng.choice(signs) for _ in range(rng.randrange(300)))) for i in range(1500)]
    docs += [(5000, None), (5001, ""), (5002, "a@b.cd_x@y.z 4111 1111-1111 1111 +44 (0)20 7946 0958 10.0.0.255")]
    found = find_personal_data(spark.createDataFrame(docs, SCHEMA).withColumn("personal_data", F.lit(1)))
    spans = {r.doc_id: [tuple(s)[:3] for s in r.personal_data if s.kind != "iban"] for r in found.collect()}
    assert spans == {i: plain_spans(text) for i, text in docs}


def test_personal_data_in_very_long_runs(spark):
    texts = ["a" * 300_000, "1" * 300_000, "a@b" + ".c" * 100_000, "1.2." * 40_000, "+1" + "." * 200_000]
    found = find_personal_data(spark.createDataFrame(list(enumerate(texts)), SCHEMA)).select("doc_id", F.size("personal_data"))
    assert dict(map(tuple, found.collect())) == {0: 0, 1: 0, 2: 1, 3: 20_000, 4: 0}


def test_masking_keeps_everything_else(spark):
    docs = [(1, "Mail to x.y@example.com, or call +1 (212) 555-0147."), (2, "IBAN DE89 3704 0044 0532 0130 00 é"), (3, "nothing"), (4, None), (5, "contact points: +49 30 1234567")]
    masked = mask_personal_data(spark.createDataFrame(docs, SCHEMA).withColumn("extra", F.lit(7)))
    assert {r.doc_id: r.text for r in masked.collect()} == {1: "Mail to <email>, or call <phone>.", 2: "IBAN <iban> é", 3: "nothing", 4: None, 5: "contact points: <phone>"}
    assert masked.columns == ["doc_id", "text", "extra"]


def test_accounts_end_where_their_number_does(spark):
    # Example numbers, not real accounts.
    numbers = ["AT611904300234573201", "AT61 1904 3002 3457 3201", "BE68 5390 0754 7034", "ES9121000418450200051332", "DE89 3704 0044 0532 0130 00", "NO93 8601 1117 947"]
    docs = [(i, f"IBAN {number} {word} GIBAATWW") for i, (number, word) in enumerate((n, w) for n in numbers for w in ("BIC", "SWIFT", "1234", "é"))]
    found = find_personal_data(spark.createDataFrame(docs, SCHEMA)).collect()
    assert [[r.text[s.start:s.end] for s in r.personal_data if s.kind == "iban"] for r in found] == [[n] for n in numbers for _ in range(4)]
    assert {r.text.split()[1] for r in mask_personal_data(spark.createDataFrame(docs, SCHEMA)).collect()} == {"<iban>"}


def test_url_rules(spark):
    rules = [("net", "/", BLOCK), ("example.net", "/en/", ALLOW), ("example.net", "/en/x", BLOCK)]
    urls = {"http://A.example.NET/en/1?q": ("a.example.net", "/en/1", "example.net/en/", ALLOW), "https://example.net/en/xy/": ("example.net", "/en/xy/", "example.net/en/x", BLOCK),
            "http://b.net/": ("b.net", "/", "net/", BLOCK), "http://b.net": ("b.net", "", None, ALLOW), "ftp://subnet/#/": ("subnet", "/", None, ALLOW), "no url": ("", "", None, ALLOW), None: ("", "", None, ALLOW)}
    found = judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules)
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in found.collect()} == urls
    with pytest.raises(ValueError):
        RuleTrie([("a", "/", "maybe")])


def test_language_of_held_out_texts(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    held_out = F.col("doc_id") % 4 == 1
    known = learn_dictionaries(docs, ~held_out)
    found = identify_language(docs.where(held_out), known)
    right, total = found.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert right >= 0.95 * total
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "123 !?"), (4, "x")], SCHEMA)
    rows = {r.doc_id: r for r in identify_language(odd, known).collect()}
    assert [rows[i].lang_pred == "und" and rows[i].lang_rejected for i in (1, 2, 3, 4)] == [True, True, True, False]
    assert {r.lang_pred for r in identify_language(odd, {}).collect()} == {"und"}


def test_texts_are_rejected_by_content_and_not_by_length(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").where("text is not null and lang in ('de', 'en')")
    held_out = F.col("doc_id") % 4 == 1
    compressors = Compressors(learn_dictionaries(docs, ~held_out))
    texts = {lang: [r.text for r in docs.where(held_out & (F.col("lang") == lang)).orderBy("doc_id").limit(100).collect()] for lang in ("de", "en")}
    rng = random.Random(4)
    for lang, own in texts.items():
        words = " ".join(own).split()
        found, _, rejected = compressors.classify(" ".join(rng.choices(words, k=4_000_000)))
        assert found == lang and not rejected
        assert sum(compressors.classify(text)[2] for text in own) <= 0.02 * len(own)
    noise = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz     ", k=2000)) for _ in range(50)]
    assert sum(compressors.classify(text)[2] for text in noise) >= 45


def test_lexicon_sees_through_disguise_and_respects_exceptions():
    word, phrase = fold("idiot").strip(), fold("idiot savant").strip()
    matcher = Matcher(Lexicon({word: 3.0}, [phrase], 0.1))
    assert all(matcher.score(text) >= 0.5 for text in ("you idiot!", "you 1D10T", "you іdiоt", "ídiot " + "word " * 300))
    assert [matcher.score(text) for text in ("an idiot savant", "idiotic", "", None)] == [0, 0, 0, 0]


def test_lexicon_is_learned_from_labels(spark):
    rng = random.Random(8)
    words = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeou" for c in "mnprt"]
    docs = [(i, " ".join([*(rng.choice(words) for _ in range(30)), *(["scumbag"] if i % 5 == 0 else []), rng.choice(words)])) for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(200)], "doc_id long, toxic int")
    table = spark.createDataFrame(docs, SCHEMA)
    matcher = Matcher(learn_lexicon(table, labels, F.col("doc_id") < 200))
    assert all((matcher.score(text) >= 0.5) == (i % 5 == 0) for i, text in docs)
    assert Matcher(learn_lexicon(table, labels.limit(0), F.lit(True))).score("scumbag") == 0


def test_words_at_the_edge_of_clean_texts_stay_in_the_lexicon(spark):
    rng = random.Random(9)
    words = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeou" for c in "mnprt"]
    some = lambda: " ".join(rng.choice(words) for _ in range(15))
    docs = [(i, f"{some()} scumbag {some()}" if i < 60 else f"scumbag {some()}" if i < 66 else some()) for i in range(200)]
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(200)], "doc_id long, toxic int")
    lexicon = learn_lexicon(spark.createDataFrame(docs, SCHEMA), labels, F.lit(True))
    assert fold("scumbag").strip() in lexicon.weights and not lexicon.exceptions
    assert Matcher(lexicon).strength(docs[0][1]) > 0


def test_plan_holds_every_piece_with_little_waste():
    rng = np.random.default_rng(1)
    counts = {int(s): int(n) for s, n in zip(range(1, 257), rng.integers(0, 400, 256))}
    patterns = plan(counts, 256)
    placed = {}
    for content, uses in patterns:
        assert sum(size * n for size, n in content.items()) <= 256
        for size, n in content.items():
            placed[size] = placed.get(size, 0) + n * uses
    assert placed == {s: n for s, n in counts.items() if n}
    assert sum(uses for _, uses in patterns) <= 1.01 * sum(s * n for s, n in counts.items()) / 256 + 2
    assert plan({}, 256) == []


def test_packed_pieces_rebuild_the_documents(spark):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(2)
    docs = [(i, " ".join(rng.choice(["The", "größe", "año,", "\n\n", "x1", "<|endoftext|>", "😀"]) for _ in range(rng.choice([3, 50, 900, 3000])))) for i in range(60)]
    docs += [(100, None), (101, "")]
    pieces = pack(spark.createDataFrame(docs, SCHEMA)).toPandas()
    for doc_id, text in docs:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = pieces[pieces.doc_id == doc_id].sort_values("start")
        assert own.length.sum() == len(ids) == own.doc_tokens.iloc[0]
        assert np.concatenate(list(own.ids)).tolist() == ids.tolist() and [len(x) for x in own.ids] == list(own.length)
        crc32 = ids_crc32(pa.array(list(own.ids), pa.list_(pa.int32()))).to_pylist()
        assert [zlib.crc32(ids[p.start:p.start + p.length].tobytes()) for p in own.itertuples()] == crc32
    ordered = pieces.sort_values(["sequence_id", "offset"])
    ends = ordered.groupby("sequence_id").length.cumsum()
    assert (ordered.offset == ends - ordered.length).all() and ends.max() <= SEQUENCE_TOKENS


def test_very_long_white_space_is_encoded():
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoder, n = Encoder(read_ranks()), 1_200_000
    for text in (" " * n, "a\x1c" + "\n" * n + "b  c", "a" + " " * n + "<|endoftext|>" + "\t " * n + "é" + " " * 150_000 + "1"):
        assert encoder.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
