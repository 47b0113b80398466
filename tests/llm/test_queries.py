"""Tests that run the query jobs against the sample tables."""

import re
import zlib
from collections import Counter
from hashlib import sha256
from importlib.resources import files

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from lumagrade.llm import queries
from lumagrade.llm.vocabularies import resolve_tokenizer_path
from tests.llm import brute_force


def read_column_pairs(tables_dir, name, value_column):
    table = pq.read_table(f"{tables_dir}/{name}.parquet")
    return list(zip(table[0].to_pylist(), table[value_column].to_pylist()))


@pytest.mark.parametrize(
    "name", ["nearest_embeddings", "near_copy_components", "repeated_phrase_report"]
)
def test_job_matches_reference_sql(spark, small_tables, name):
    connection = duckdb.connect()
    for table in ("documents", "embeddings"):
        connection.read_parquet(f"{small_tables}/{table}.parquet").create_view(table)
    expected = connection.sql(
        files("lumagrade.llm").joinpath(f"sql/{name}.sql").read_text()
    )
    result_df = getattr(queries, name)(spark, small_tables)
    spark_types = {"BIGINT": "bigint", "INTEGER": "int", "VARCHAR": "string"}
    assert result_df.dtypes == [
        (column, spark_types[str(duckdb_type)])
        for column, duckdb_type in zip(expected.columns, expected.types)
    ]
    assert sorted(map(tuple, result_df.collect())) == sorted(expected.fetchall())


def test_repeated_byte_report_matches_brute_force(spark, small_tables):
    expected = []
    for doc_id, spans, retained_bytes in brute_force.deduplicate_byte_spans(
        read_column_pairs(small_tables, "documents", "text"), 200
    ):
        n_removed = sum(end - start for start, end in spans)
        expected.append(
            (
                doc_id,
                len(retained_bytes) + n_removed,
                n_removed,
                len(spans),
                sha256(retained_bytes).hexdigest(),
            )
        )
    assert sorted(
        map(tuple, queries.repeated_byte_report(spark, small_tables).collect())
    ) == sorted(expected)


def test_packed_chunks_include_token_id_checksum(spark, small_tables):
    tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path(queries.PACKING_TOKENIZER))
    )
    expected = {}
    for doc_id, text in read_column_pairs(small_tables, "documents", "text"):
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        expected |= {
            (doc_id, start): zlib.crc32(token_ids[start : start + 2048])
            for start in range(0, len(token_ids), 2048)
        }
    packed_df = queries.packed_sequences(spark, small_tables)
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert {
        (row.doc_id, row.start): row.ids_crc32 for row in packed_df.collect()
    } == expected


def test_every_document_is_counted_and_encoded_losslessly(spark, small_tables):
    texts = dict(read_column_pairs(small_tables, "documents", "text"))
    counts_df = queries.word_piece_counts(spark, small_tables).filter(
        "n_tokens >= n_words AND n_unknown = 0"
    )
    expected_word_counts = {
        doc_id: len(brute_force.split_words(text)) for doc_id, text in texts.items()
    }
    assert {
        row.doc_id: row.n_words for row in counts_df.collect()
    } == expected_word_counts
    assert queries.sampled_segmentations(spark, small_tables).filter(
        "lossless AND n_pieces > 0"
    ).count() == len(texts)


def test_every_page_gets_longest_matching_site_rule(spark, learnable_tables):
    site_rules = [rule for kind, rule, _ in queries.URL_RULES if kind == "site"]
    expected = []
    for page_id, url in read_column_pairs(learnable_tables, "pages", "url"):
        host, path = re.match(
            r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
        ).groups()
        host = host.encode().lower().decode()
        host_rules = (
            rule
            for rule in site_rules
            if f".{host}".endswith("." + rule[: rule.index("/")])
        )
        matching_rules = [
            rule for rule in host_rules if path.startswith(rule[rule.index("/") :])
        ]
        expected.append(
            (page_id, host, path, max(matching_rules, key=len, default=None))
        )
    verdicts_df = queries.url_verdicts(spark, learnable_tables).select(
        "page_id", "host", "path", "rule"
    )
    assert sorted(map(tuple, verdicts_df.collect())) == sorted(expected)


def test_every_page_gets_verdict_from_built_in_rules_or_rules_file(
    spark, small_tables, tmp_path
):
    verdicts = queries.url_verdicts(spark, small_tables).collect()
    verdict_by_rule = {rule: verdict for _, rule, verdict in queries.URL_RULES} | {
        None: "allow"
    }
    assert len(verdicts) == len(read_column_pairs(small_tables, "pages", "url"))
    assert all(
        row.verdict == verdict_by_rule[row.rule or row.pattern] for row in verdicts
    )
    (tmp_path / "rules.csv").write_text("kind,rule,verdict\npattern,*,block\n")
    blocked_df = queries.url_verdicts(spark, small_tables, str(tmp_path / "rules.csv"))
    assert {(row.rule, row.pattern, row.verdict) for row in blocked_df.collect()} == {
        (None, "*", "block")
    }


@pytest.mark.parametrize(
    ("job", "least_caught"),
    [(queries.perplexity_verdicts, 0.65), (queries.rule_verdicts, 0.95)],
)
def test_filters_agree_with_held_out_labels(
    spark, learnable_tables, tmp_path, job, least_caught
):
    labels = pq.read_table(f"{learnable_tables}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{learnable_tables}/documents.parquet")
    pq.write_table(labels[::2], tmp_path / "labels.parquet")
    predictions = {row.doc_id: row.kept for row in job(spark, str(tmp_path)).collect()}
    confusion_matrix = Counter(
        (row["quality"], predictions[row["doc_id"]]) for row in labels[1::2].to_pylist()
    )
    assert confusion_matrix[1, True] >= 0.92 * (
        confusion_matrix[1, True] + confusion_matrix[1, False]
    )
    assert confusion_matrix[0, False] >= least_caught * (
        confusion_matrix[0, True] + confusion_matrix[0, False]
    )
