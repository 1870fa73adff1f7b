from collections import defaultdict

import pytest
from pyspark.errors import StreamingQueryException

from isotherm.llm import queries, sql
from isotherm.llm.exact_dedup import ExactDuplicateIndex
from tests.comparison import assert_same_rows
from tests.llm.corpora import ascii_lower, make_edge_case_documents, write_documents


def reference_dedup(documents):
    groups = defaultdict(list)
    for doc_id, text in documents:
        groups[ascii_lower(text)].append(doc_id)
    for ids in groups.values():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0))
        yield from (
            (doc_id, ids[-1], len(ids), n == len(ids))
            for n, doc_id in enumerate(ids, 1)
        )


def assert_dedup_matches_reference(index, documents):
    result = index.verdicts().select("doc_id", "keep_id", "group_size", "kept")
    assert_same_rows(result.collect(), reference_dedup(documents))


def make_ledger(spark, base_dir, **options):
    (base_dir / "in").mkdir(exist_ok=True)
    return ExactDuplicateIndex(
        spark, str(base_dir / "in"), str(base_dir / "ledger"), **options
    )


def test_query_matches_reference_sql(spark, corpus):
    corpus.assert_matches(queries.exact_copies(spark, corpus.folder), sql.EXACT_COPIES)


def test_state_survives_restart_and_tracks_first_seen_id(spark, tmp_path):
    first_batch = make_edge_case_documents()
    second_batch = [(0, "one"), (99, "oNe"), (50, "new"), (51, None)]
    write_documents(tmp_path / "in/early 100%.parquet", first_batch)
    make_ledger(spark, tmp_path).catch_up()
    write_documents(tmp_path / "in/late/part.parquet", second_batch)

    index = make_ledger(spark, tmp_path)
    query = index.start()
    query.awaitTermination()

    assert query.lastProgress.numInputRows == len(second_batch)
    assert "rocksdbSstFileSize" in query.lastProgress.stateOperators[0].customMetrics
    assert_dedup_matches_reference(index, first_batch + second_batch)
    duplicates = index.verdicts().filter("keep_id = 99").collect()
    assert len(duplicates) == 4 and {row.first_id for row in duplicates} == {4}


def test_hash_collisions_do_not_merge_distinct_texts_in_any_batch(
    spark, tmp_path, as_if_large
):
    documents = [(n, "Hot copy" if n % 3 else f"TEXT {n % 40}") for n in range(600)]
    write_documents(tmp_path / "in/a.parquet", documents[:300])
    write_documents(tmp_path / "in/b.parquet", documents[300:])
    index = make_ledger(spark, tmp_path, digest=lambda data: str(len(data) % 2))

    query = index.start(batch_bytes=1)
    query.awaitTermination()

    assert query.lastProgress.batchId == 1
    assert_dedup_matches_reference(index, documents)


def test_digest_match_raises_if_original_was_deleted(spark, tmp_path):
    write_documents(tmp_path / "in/a.parquet", [(1, "same")])
    index = make_ledger(spark, tmp_path).catch_up()
    (tmp_path / "in/a.parquet").unlink()
    write_documents(tmp_path / "in/b.parquet", [(2, "same")])

    with pytest.raises(StreamingQueryException, match="has left the source"):
        index.catch_up()


def test_empty_source_directory_returns_no_rows(spark, tmp_path):
    assert_dedup_matches_reference(make_ledger(spark, tmp_path).catch_up(), [])
