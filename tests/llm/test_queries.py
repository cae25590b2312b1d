import pytest
from pyspark import TaskContext

import corpus_pipeline
from kerbstone.llm import queries
from kerbstone.llm.mixing import plan_mix, round_robin_weights
from kerbstone.llm.warc import read_records, write_archives
from kerbstone.session import map_concurrently
from kerbstone.storage.scratch import materialise
from tests.llm.corpus import (
    CLASHING_COLUMN_NAMES,
    assert_query_matches_sql,
    documents,
    plain_words,
)
from tests.support import records, collect_sorted_rows

QUERIES_WITH_SQL = [
    queries.exact_duplicates,
    queries.repeated_passages,
    queries.boilerplate_free_texts,
    queries.archived_pages,
]

LEADING_COLUMNS = {
    queries.exact_duplicates: "doc_id:bigint,keep_id:bigint,group_size:bigint,kept:boolean,text_sha256:string",
    queries.document_languages: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    queries.document_token_counts: "doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:boolean",
    queries.source_mix: "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint",
    queries.repeated_passages: "doc_id:bigint,n_words:bigint,n_removed:bigint,kept_sha256:string",
    queries.boilerplate_free_texts: "doc_id:bigint,source:string,text:string,n_lines_removed:bigint",
    queries.document_licences: "doc_id:bigint,licences:array<string>,terms:string",
    queries.benchmark_contamination: "doc_id:bigint,contaminated:boolean,n_items:bigint,item_id:bigint",
    queries.near_duplicate_classes: "doc_id:bigint,class_id:bigint,class_size:bigint,kept:boolean",
    queries.archived_pages: "page_id:bigint,payload_bytes:bigint,payload_digest:string,record_type:string",
    corpus_pipeline.run: "doc_id:bigint,text:string,lang:string,source:string",
}


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_its_sql(spark, odd_corpus, query):
    assert_query_matches_sql(spark, query, odd_corpus)


def test_empty_input_returns_no_rows_with_expected_schema(spark, empty_corpus):
    def assert_empty_with_schema(query) -> None:
        result = query(spark, empty_corpus)
        assert (
            result.schema.simpleString().startswith(f"struct<{LEADING_COLUMNS[query]}")
            and not result.collect()
        )

    map_concurrently(spark, assert_empty_with_schema, LEADING_COLUMNS)


def test_task_retries_do_not_change_results(spark, odd_corpus, tmp_path):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("simulated loss of an executor")

    def archive_and_mix(docs, folder: str) -> list[list[tuple]]:
        write_archives(
            docs.selectExpr("doc_id AS page_id", "source AS url", "text AS html"),
            folder,
        )
        written = read_records(spark, folder).select("record_id", "payload_digest")
        return [
            collect_sorted_rows(written),
            collect_sorted_rows(plan_mix(docs, round_robin_weights([2, 1])).shares()),
        ]

    docs = spark.read.parquet(f"{odd_corpus}/documents.parquet").repartition(
        3, "doc_id"
    )
    flaky_docs = docs.mapInArrow(fail_on_first_attempt, docs.schema)
    assert archive_and_mix(flaky_docs, str(tmp_path / "shaky")) == archive_and_mix(
        docs, str(tmp_path / "steady")
    )


def test_pipeline_stages_transform_rows_and_preserve_input_columns(spark, odd_corpus):
    english_rows = [
        row for row in records(odd_corpus, "documents") if row["lang"] == "en"
    ]
    words = [
        word
        for text in dict.fromkeys(row["text"] for row in english_rows)
        for word in plain_words(text)
    ]
    clean_texts = [" ".join(words[offset::40][:100]) for offset in range(12)]
    benchmark_text = records(odd_corpus, "benchmark")[0]["text"]
    texts = [f"{text}\nShare this page" for text in clean_texts[:8]]
    texts += [
        None,
        "",
        "404",
        f"{clean_texts[0]} again",
        f"{clean_texts[8]} {benchmark_text}",
        " ".join(reversed(words)),
    ]
    rows = [
        (doc_id, text, "en", "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    rows += [
        rows[1],
        (None, clean_texts[9], None, None, None),
        (2, clean_texts[10], None, "books", None),
    ]
    docs = documents(spark, rows, "lang string, source string, n_chars int")

    results = {}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = materialise(
            stage(spark, [docs, *results.values()][-1], odd_corpus)
        )
    mix = results.pop("mixing")
    assert all(result.dtypes == docs.dtypes for result in results.values())
    assert {
        name: [row[0] for row in collect_sorted_rows(result)]
        for name, result in results.items()
    } == {
        "language_id": [None, 0, 1, 1, 2, 2, 3, 4, 5, 6, 7, 11, 12, 13],
        "line_dedup": [None, 0, 1, 1, 2, 2, 3, 4, 5, 6, 7, 11, 12, 13],
        "near_dedup": [None, 0, 1, 2, 2, 3, 4, 5, 6, 7, 12, 13],
        "decontamination": [None, 0, 1, 2, 2, 3, 4, 5, 6, 7, 13],
    }
    retained_rows = collect_sorted_rows(results["decontamination"])
    assert (
        0,
        clean_texts[0],
        "en",
        "web",
        len(clean_texts[0]),
        *CLASHING_COLUMN_NAMES,
    ) in retained_rows
    sampled_rows = collect_sorted_rows(mix.drop("epoch", "mix_offset"))
    assert set(sampled_rows) <= set(retained_rows) and len(sampled_rows) > len(
        retained_rows
    )
