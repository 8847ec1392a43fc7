"""Each corpus operator on small rows: against brute force, an exact round trip or its own promises."""

import glob
import gzip
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dimfold.llm import language_model, lattice_dedup, line_dedup, piece_encoding, quality_rules, sharding, source_mix, token_files, warc
from dimfold.llm.components import connected_components

TEXTS = [None, "", " \n\t", "one", "Two  words", "é漢☃ ▁ x", "<|endoftext|> a\n \nb  c", "word " * 400, "no" * 900, "x y z\n" * 60, "Two  words"]
SCHEMA = "doc_id long, text string, lang string, source string, size int, ids string"


def documents(spark, texts=TEXTS):
    return spark.createDataFrame([(i, t, None if i % 5 == 0 else "en", None if i % 4 == 0 else f"s{i % 3}", 1, "x") for i, t in enumerate(texts)], SCHEMA)


def test_components_of_paths_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7), (200, 200)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_pieces_restore_texts_and_chunks_cost_nothing(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    whole = {r.doc_id: r for r in piece_encoding.decode_pieces(piece_encoding.encode_pieces(documents(spark), model), model).collect()}
    cut = {r.doc_id: r.ids for r in piece_encoding.encode_pieces(documents(spark), model, chunk=64).collect()}
    words = piece_encoding.Vocabulary.load(model)
    for i, text in enumerate(TEXTS):
        assert bytes(whole[i].decoded) == (text or "").encode()
        assert words.total(np.array(cut[i], "<i4").tobytes()) == words.total(np.array(whole[i].ids, "<i4").tobytes())


def test_pieces_do_not_depend_on_where_a_text_is_cut(spark):
    rng = random.Random(7)
    made = ["".join(rng.choice(letters) for _ in range(rng.randrange(60, 900))) for letters in ("ab", "aeinorst", "aeinorst ", "=-", "é漢n ") for _ in range(12)]
    made += ["a" * 700, " " * 500, "=" * 333 + " end", "banana" * 90]
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    whole, *cut = ({r.doc_id: r.ids for r in piece_encoding.encode_pieces(documents(spark, made), model, chunk=n).collect()} for n in (1 << 15, 64, 201))
    assert len(whole) == len(made) and all(ids == whole for ids in cut)


def test_words_encoded_together_equal_the_search_of_each():
    words = piece_encoding.Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rng = random.Random(5)
    texts = ["".join(rng.choice("aeinorst  \n,é漢☃") for _ in range(rng.randrange(200))) for _ in range(300)]
    words.encode_all([t for t in TEXTS if t] + texts)
    assert len(words.known) > 1000
    assert all(ids == words.best(word) for word, ids in words.known.items())


def test_mix_meets_targets(spark):
    rng = random.Random(1)
    texts = ["w " * rng.randint(0, 60) for _ in range(900)] + [None]
    rows, again = ({r.doc_id: r for r in source_mix.mix_sources(documents(spark, texts)).collect()} for _ in range(2))
    assert len(rows) == len(texts) and rows == again
    taken, sizes, targets = {}, {}, {}
    for r in rows.values():
        assert r.taken <= 3 * r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        sizes[r.source], targets[r.source] = r.source_size, r.target
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    assert all(abs(taken[s] - targets[s]) <= 30 and targets[s] <= 3 * sizes[s] for s in sizes)


def test_copies_follow_each_documents_own_odds(spark):
    rng = random.Random(6)
    rows = [(i, "w " * rng.choice((2, 9, 40)), "small" if i % 4 else "large") for i in range(12000)]
    found = source_mix.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), weights=(1, 6), most_repeats=2)
    classes = found.groupBy("source", "size").agg(F.avg("copies").alias("copies"), F.avg("expected").alias("expected"),
                                               F.sum("taken").alias("taken"), F.avg("target").alias("target")).orderBy("size").collect()
    for source in ("small", "large"):
        short, medium, long = (r for r in classes if r.source == source)
        assert short.expected > medium.expected > long.expected
        assert all(abs(r.copies - r.expected) < 0.06 for r in (short, medium, long))
        assert short.taken + medium.taken + long.taken == pytest.approx(short.target, abs=40)


def test_targets_stop_at_the_cap(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 1000), (None, 0)], "source string, source_size long")
    found = {r.source: r.target for r in source_mix.source_targets(sizes, (5, 2, 1), 3).collect()}
    assert found == {"a": 30, "b": 300, "c": 780, None: 0}


def test_quality_counts_and_base_rule(spark):
    rows = {r.doc_id: r for r in quality_rules.rate_quality(documents(spark)).collect()}
    assert len(rows) == len(TEXTS) and not any(rows[i].kept for i in range(5))
    assert (rows[7].n_words, rows[7].n_repeat_words, rows[7].word_chars, rows[7].base_failed) == (400, 400, 1600, True)
    assert (rows[9].n_dup_lines, rows[5].word_chars, rows[6].n_symbols) == (59, 5, 4)


def test_sketches_give_quartiles_within_their_ratio(spark):
    rng = np.random.default_rng(9)
    values = rng.lognormal(size=(3000, len(quality_rules.MEASURES))) * (rng.random((3000, 1)) > 0.1)
    table = spark.createDataFrame([("en", *map(float, v)) for v in values], ["lang", *quality_rules.MEASURES])
    for r in quality_rules.quartiles(quality_rules.sketches(table, ["lang"]), ["lang"]).collect():
        exact = np.quantile(values[:, list(quality_rules.MEASURES).index(r.measure)], (0.25, 0.75), method="inverted_cdf")
        assert r.texts == 3000 and np.allclose((r.low, r.high), exact, rtol=quality_rules.RATIO - 1)


def test_one_more_text_does_not_switch_thresholds(spark):
    def text(length):
        return " ".join(f"{k:0{length}d}" for k in range(24))  # made-up words of one length

    kept = []
    for n in (199, 200):
        rows = [(i, text(4), "en", "large") for i in range(1000)] + [(1000 + i, text(7), "en", "small") for i in range(n)]
        rated = quality_rules.rate_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
        kept.append(rated.filter("doc_id = 1000").first().kept)
    assert kept == [True, True]


def test_later_copies_of_passages_go(spark):
    def words(tag, n):
        return " ".join(f"{tag}{i}" for i in range(n))

    passage = words("p", 30) + "\n\n" + words("q", 30)
    texts = [words("a", 9) + "\n" + passage, passage + "\n" + words("b", 9), words("p", 30) + "\n" + words("c", 9), words("d", 60) + "\n" + words("d", 60), None, ""]
    rows = {r.doc_id: r for r in line_dedup.remove_repeated_lines(documents(spark, texts)).collect()}
    assert [rows[i].text for i in range(6)] == [texts[0], words("b", 9), texts[2], words("d", 60), None, ""]


def test_cuts_are_minimax():
    rng = random.Random(2)
    for _ in range(50):
        sizes = [rng.randint(1, 9) for _ in range(rng.randint(1, 9))]
        cuts = [0, *sharding.minimax_cuts(sizes, 3), len(sizes)]
        best = min(max(sum(sizes[:a]), sum(sizes[a:b]), sum(sizes[b:])) for a in range(len(sizes) + 1) for b in range(a, len(sizes) + 1))
        assert len(cuts) <= 4 and max(sum(sizes[a:b]) for a, b in zip(cuts, cuts[1:])) == best


def test_shards_number_their_rows(spark):
    rows = sharding.shard_by_bytes(documents(spark), 3).collect()
    for shard in {r.shard for r in rows}:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    assert len({r.shard for r in rows if r.doc_id in (4, 10)}) == 1


def test_lattice_links_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 24))
    x[100:200] = x[:100] + rng.normal(size=(100, 24)) * 0.1
    x[200:220] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, []), (902, [0.0] * 24), (903, [float("nan")] * 24), (904, [None] * 24)]
    found = {r.vec_id: r for r in lattice_dedup.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), block=64).collect()}
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    assert [found[i].n_links for i in range(300)] == near.tolist()
    assert all(found[i].kept and found[i].n_links == 0 for i in range(900, 905))


def test_archives_restore_pages(spark, warehouse):
    pages = [(i, f"http://test/{i}", t) for i, t in enumerate([*TEXTS, "WARC/1.1\r\n\r\n" * 50, "word " * 400, "é" * 9000])]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{warehouse}/w", segment=700)
    rows = {r.page_id: r for r in warc.read_archives(spark, f"{warehouse}/w").collect()}
    assert (rows[12].record_type, rows[12].refers_to, rows[12].payload) == ("revisit", 7, None)
    assert all(bytes(rows[i].payload) == (t or "").encode() for i, _, t in pages if i != 12)


def test_archives_may_be_compressed_record_by_record(spark, warehouse):
    pages = spark.createDataFrame([(i, "http://test", f"page {i} " * 20) for i in range(9)], "page_id long, url string, html string")
    warc.write_archives(pages.coalesce(1), f"{warehouse}/w")
    expected = sorted(warc.read_archives(spark, f"{warehouse}/w").collect())
    os.makedirs(f"{warehouse}/split")
    for k, path in enumerate(glob.glob(f"{warehouse}/w/**/*.gz", recursive=True)):
        with open(path, "rb") as f, open(f"{warehouse}/split/{k}.warc.gz", "wb") as out:
            starts = gzip.decompress(f.read()).split(b"WARC/1.1\r\n")
            out.write(b"".join(gzip.compress(b"WARC/1.1\r\n" + record) for record in starts[1:]))
    assert len(expected) == 9 and sorted(warc.read_archives(spark, f"{warehouse}/split").collect()) == expected


def test_token_files_restore_ids(spark, warehouse):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tool = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as f:
        token_files.write_tokens(documents(spark), f"{warehouse}/t", f.read())
    stored = {r.doc_id: r.ids for r in token_files.read_tokens(spark, f"{warehouse}/t").collect()}
    assert stored == {i: tool.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(TEXTS)}
    start = 0
    for r in sorted(token_files.token_index(spark, f"{warehouse}/t").collect()):
        assert (r.start, r.ids_crc32) == (start, zlib.crc32(np.array(stored[r.doc_id], "<u4").tobytes()))
        start += r.n_tokens


def token_encoder():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return token_files.Encoder(f.read())


def test_token_units_join_to_the_ids_of_whole_texts():
    rng = random.Random(2)
    bits = ["a", "B", "é", "7", " ", "  ", "\n", "\t", "\r\n", "\x1c", "\x85", "\xa0", "\u2003", "\u3000", "\u200b", ".", ",", "!", "'s", "'", "…", "»", "漢", "☃",
            "<|endoftext|>", "endoftext", "|>"]
    texts = [*TEXTS, *("".join(rng.choices(bits, k=rng.randrange(30))) for _ in range(20000))]
    tool = token_encoder()
    column = pa.array([None if t is None else t.encode() for t in texts], pa.binary())
    expected = [tool.tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for t in texts]
    assert tool.encode(column).to_pylist() == expected
    assert tool.encode(column.slice(5, 90)).to_pylist() == expected[5:95]


def test_words_are_encoded_once_whatever_mark_closes_them():
    tool = token_encoder()
    tool.encode(pa.array([b"word word, word. word; word", b"word word! word"], pa.binary()))
    assert set(tool.known) == {b"word", b" word", b",", b".", b";", b"!"}


def test_model_beats_single_words_on_held_out_copies(spark):
    rng = random.Random(4)
    lines = [" ".join(f"w{rng.randint(0, 300)}" for _ in range(30)) for _ in range(20)]
    rows = language_model.score_texts(documents(spark, [*TEXTS, *(rng.choice(lines) for _ in range(300))])).collect()
    unseen = [r for r in rows if r.held_out]
    assert len(rows) == len(TEXTS) + 300 and sum(r.score for r in unseen) > sum(r.base_score for r in unseen)
    assert next(r for r in rows if r.doc_id == 0).n_tokens == 1


def test_scores_are_those_of_a_trigram_model(spark):
    rng = random.Random(8)
    texts = [" ".join(rng.choice("abcdefg") for _ in range(rng.randint(0, 12))) for _ in range(200)]  # made-up words
    rows = {r.doc_id: r for r in language_model.score_texts(documents(spark, texts)).collect()}
    seen = [{}, {}, {}]  # counts of one, two and three words
    after = [{}, {}]  # how often something follows one and two words
    split = {i: ["", "", *t.split(), ""] for i, t in enumerate(texts)}
    for i, words in split.items():
        for k in range(2, len(words) * (not rows[i].held_out)):
            for n, found in enumerate(seen):
                found[tuple(words[k - n:k + 1])] = found.get(tuple(words[k - n:k + 1]), 0) + 1
            for n, found in enumerate(after, 1):
                found[tuple(words[k - n:k])] = found.get(tuple(words[k - n:k]), 0) + 1
    total, k_, b_ = sum(seen[0].values()), language_model.K, language_model.B
    for i, words in split.items():
        score = 0.0
        for k in range(2, len(words)):
            v, u, w = words[k - 2:k + 1]
            one = (seen[0].get((w,), 0) + 1) / (total + len(seen[0]) + 1)
            two = seen[1].get((u, w), 0) + k_ * one
            score += np.log10((seen[2].get((v, u, w), 0) + b_ * two) / (after[1].get((v, u), 0) + b_ * (after[0].get((u,), 0) + k_)))
        assert rows[i].score == pytest.approx(score, abs=0.001 * len(words))


def test_empty_tables(spark, warehouse):
    empty = spark.createDataFrame([], SCHEMA)
    for made in (quality_rules.rate_quality, source_mix.mix_sources, line_dedup.remove_repeated_lines, sharding.shard_by_bytes, language_model.score_texts):
        assert made(empty).count() == 0
    assert lattice_dedup.near_vectors(empty.select("doc_id", F.lit(None).cast("array<float>").alias("v")), "doc_id", "v").count() == 0
