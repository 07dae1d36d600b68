"""Every operator gives a defined result for odd rows and for empty tables."""

import pytest

from changeflow.llm import (
    bpe,
    decontaminate,
    language_model,
    license_scan,
    main_text,
    quality,
    sketch_join,
    token_files,
    toxicity,
    url_lists,
)
from changeflow.session import run_dir


def stored(spark, docs, folder):
    files = run_dir(spark, "tokens")
    token_files.write_token_files(docs, files, f"{folder}/word_bpe_49k.json")
    return token_files.read_token_files(spark, files)


def labels(spark):
    return spark.createDataFrame([(6, 1), (4, 0), (7, None), (None, 1)], "doc_id long, toxic int")


def items(spark):
    return spark.createDataFrame([(1, "Quick brown FOX jumps"), (2, None), (None, "")], "item_id long, text string")


def entries(spark):
    return spark.createDataFrame([], "list string, pattern string, since timestamp, listed boolean")


OPERATORS = {
    "language_model": lambda s, d, t: language_model.score_texts(d, d.doc_id % 2 == 0),
    "url_lists": lambda s, d, t: url_lists.judge_captures(d.selectExpr("*", "current_timestamp() at"), entries(s), "text", "at"),
    "main_text": lambda s, d, t: main_text.extract_main_text(d, "text"),
    "toxicity": lambda s, d, t: toxicity.score_documents(d, toxicity.train_on(d, labels(s))),
    "passages": lambda s, d, t: decontaminate.find_passages(d, items(s)),
    "bpe": lambda s, d, t: bpe.encode_texts(d, f"{t}/byte_bpe_50k.tiktoken"),
    "quality": lambda s, d, t: quality.judge_documents(d),
    "token_files": stored,
    "licenses": lambda s, d, t: license_scan.find_licenses(d),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_are_all_kept(spark, odd_docs, tokenizer_folder, name):
    result = OPERATORS[name](spark, odd_docs, tokenizer_folder)
    assert len(set(result.columns)) == len(result.columns)
    assert len(result.collect()) == odd_docs.count()


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table(spark, odd_docs, tokenizer_folder, name):
    assert OPERATORS[name](spark, odd_docs.limit(0), tokenizer_folder).collect() == []


def test_similar_documents_on_odd_rows(spark, odd_docs):
    groups = {(r.doc_id, r.component_id) for r in sketch_join.similar_documents(odd_docs).collect()}
    assert {(0, 0), (1, 1), (2, 2), (3, 3), (4, 4), (5, 4), (None, None)} <= groups
    assert sketch_join.similar_documents(odd_docs.limit(0)).collect() == []
    assert 5 not in {r.doc_id for r in sketch_join.keep_one_of_each(odd_docs).collect()}
