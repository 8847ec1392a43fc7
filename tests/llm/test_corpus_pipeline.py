"""Stages of the corpus pipeline on small rows."""

import corpus_pipeline


def test_every_row_of_a_repeated_document_is_encoded(spark):
    rows = [(1, "one text"), (2, "another text"), (1, "one text"), (1, "one text"), (3, None)]
    found = corpus_pipeline.encode(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(r.doc_id for r in found) == [1, 1, 1, 2, 3]
    assert len({tuple(r.ids) for r in found if r.doc_id == 1}) == 1


def _documents(spark, texts):
    """Rows with extra columns that are named like ones the stages make."""
    rows = [(i, t, "en", "web", None if t is None else len(t), i, i, "x", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, copies long, copy long, component_id string, lines_removed long")


def _prose(tag, n=60):
    return " ".join(f"{tag}word{k}" for k in range(n))  # made-up words


def test_each_stage_keeps_its_columns_and_acts(spark):
    docs = _documents(spark, [None, "", "too short", _prose("a"), _prose("a") + " more", _prose("b") + "\n" + _prose("c"), _prose("c") + " and " + _prose("d"), "w " * 300])
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, "")
        assert found.columns == docs.columns, name
        kept[name] = {r.doc_id: r for r in found.collect()}
        assert all((r.copies, r.copy, r.component_id) == (i, i, "x") for i, r in kept[name].items()), name
    assert kept["quality rules"].keys() == {3, 4, 5, 6}
    cut = kept["line dedup"]
    assert cut[6].text == "and " + _prose("d") and cut[6].n_chars == len(cut[6].text) and cut[5].text == _prose("b") + "\n" + _prose("c")
    near = kept["n-gram Jaccard join"]
    assert near.keys() == {0, 1, 2, 3, 5, 6, 7}
    assert kept["mixing sources to target weights"].keys() == {2, 3, 4, 5, 6, 7}


def test_stages_take_empty_tables(spark):
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, _documents(spark, ["x"]).limit(0), "").count() == 0, name
