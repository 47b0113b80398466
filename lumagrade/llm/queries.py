"""Jobs that run each corpus operator on a directory of Parquet tables, returning a row per document, page or match."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    broadcast,
    col,
    crc32,
    expr,
    floor,
    lit,
    regexp_replace,
    sha2,
    struct,
    transform,
    trim,
)

from lumagrade.llm.corpus import row_key, stored
from lumagrade.llm.jaccard_join import find_near_duplicate_groups
from lumagrade.llm.language_id import (
    identify_languages,
    load_language_classifier,
    save_language_classifier,
    train_language_classifier,
)
from lumagrade.llm.packing import tokenize_and_chunk, pack_pieces
from lumagrade.llm.perplexity import classify_by_perplexity
from lumagrade.llm.phrase_dedup import remove_repeated_phrases
from lumagrade.llm.piece_sampling import decode_pieces, sample_pieces
from lumagrade.llm.prefix_trie import (
    PrefixTrie,
    compute_terminal_digests,
    build_prefix_trie,
    with_last_turns,
)
from lumagrade.llm.quality_rules import apply_quality_rules
from lumagrade.llm.suffix_dedup import remove_repeated_bytes
from lumagrade.llm.token_alignment import align_tokens
from lumagrade.llm.token_counts import PieceAutomaton, count_tokens
from lumagrade.llm.token_links import (
    count_token_links,
    score_links,
    build_vocabulary_map,
    with_fingerprints,
)
from lumagrade.llm.top_k import find_top_k_matches, filter_valid_vectors
from lumagrade.llm.url_filter import apply_url_rules
from lumagrade.llm.vocabularies import (
    read_piece_vocabulary,
    read_tokenizer,
    resolve_tokenizer_path,
)
from lumagrade.sources.outputs import publish
from lumagrade.sources.tables import get_table_path

__all__ = [
    "word_piece_counts",
    "url_verdicts",
    "perplexity_verdicts",
    "repeated_byte_report",
    "rule_verdicts",
    "nearest_embeddings",
    "sampled_segmentations",
    "near_copy_components",
    "repeated_phrase_report",
    "packed_sequences",
    "shared_openings",
    "tokenizer_agreement",
    "language_predictions",
    "language_labels",
]

SENTENCE_PIECES = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"

# (kind, rule, verdict) tuples: manually reviewed sites, followed by patterns for spam, adult content,
# non-prose pages and downloads.
URL_RULES = (
    ("site", "com/", "allow"),
    ("site", "example.com/en/", "block"),
    ("site", "www.example.com/en/", "allow"),
    ("site", "net/es/", "block"),
    ("site", "net/fr/", "block"),
    ("pattern", "^casino^", "block"),
    ("pattern", "^poker^", "block"),
    ("pattern", "^bets^", "block"),
    ("pattern", "^ads^", "block"),
    ("pattern", "^cheap^*pills^", "block"),
    ("pattern", "^viagra^", "block"),
    ("pattern", "^spam^", "block"),
    ("pattern", "^adult^", "block"),
    ("pattern", "^adult^education^", "allow"),
    ("pattern", "^porn^", "block"),
    ("pattern", "^xxx^", "block"),
    ("pattern", "/wp-login.php", "block"),
    ("pattern", "/login^", "block"),
    ("pattern", "/cart^", "block"),
    ("pattern", "^sessionid=", "block"),
    ("pattern", ".exe|", "block"),
    ("pattern", ".zip|", "block"),
)

# At this limit the ids take 16 MB, or about 64 MB as a hash table.
_MAX_BROADCAST_IDS = 2_000_000
_N_REMOVED_EXPR = (
    "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed"
)


def read_corpus_table(
    spark: SparkSession, tables: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the ``tables`` directory without enforcing a schema."""
    return spark.read.parquet(get_table_path(tables, name))


def get_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the documents whose ``quality`` label is 1.

    Above the broadcast limit, the join result is materialized so that the shuffle runs only once.
    """
    docs = docs.select("doc_id", "text", "lang")
    trusted_ids = labels.filter("quality = 1").select("doc_id")
    if trusted_ids.count() <= _MAX_BROADCAST_IDS:
        return docs.join(broadcast(trusted_ids), "doc_id", "left_semi")
    return stored(docs.join(trusted_ids, "doc_id", "left_semi"))


def build_packing_plan(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    capacity: int = 2048,
    with_ids: bool = False,
) -> DataFrame:
    """Return the placement and token id checksum of each chunk. ``ids`` is only shuffled and kept if ``with_ids``."""
    chunks = tokenize_and_chunk(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir), capacity
    )
    checksummed = chunks.withColumn("ids_crc32", crc32("ids"))
    return pack_pieces(checksummed if with_ids else checksummed.drop("ids"), capacity)


def build_trie_report(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """Return the nodes from ``build_prefix_trie``, each with a digest of the conversation ids that end there."""
    return _build_node_report(build_prefix_trie(turns, conv_ids))


def _build_node_report(trie: PrefixTrie) -> DataFrame:
    report_columns = [
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
    ]
    nodes_with_digests = trie.nodes.join(
        compute_terminal_digests(trie.endings), "node_id", "left"
    )
    return nodes_with_digests.selectExpr(
        *report_columns, "coalesce(ends_sha256, sha2('', 256)) AS ends_sha256"
    )


def word_piece_counts(
    spark: SparkSession, tables: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words and greedily matched word pieces in each document."""
    automaton = PieceAutomaton.from_sentence_pieces(
        read_piece_vocabulary(resolve_tokenizer_path(SENTENCE_PIECES, tokenizer_dir))
    )
    return count_tokens(read_corpus_table(spark, tables), automaton)


def url_verdicts(
    spark: SparkSession, tables: str, rules: str | None = None
) -> DataFrame:
    """Allow or block each page by URL, and report the site rule or pattern that was applied.

    ``rules`` is the path of a CSV file with the header ``kind,rule,verdict`` that replaces the built-in rules.
    """
    if rules:
        rules_df = spark.read.csv(
            rules,
            "kind string, rule string, verdict string",
            header=True,
            mode="FAILFAST",
        )
    else:
        rows = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
        rules_df = spark.tvf.inline(rows).toDF("kind", "rule", "verdict")
    classified = apply_url_rules(
        read_corpus_table(spark, tables, "pages").select("page_id", "url"), rules_df
    )
    verdict_exprs = [
        "if(kind = 'site', rule, NULL) AS rule",
        "verdict",
        "if(kind = 'pattern', rule, NULL) AS pattern",
    ]
    return classified.selectExpr("page_id", "host", "path", *verdict_exprs)


def perplexity_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Classify each document by its perplexity under a model trained on the documents labelled as good."""
    docs = read_corpus_table(spark, tables)
    trusted_docs = get_trusted_documents(
        docs, read_corpus_table(spark, tables, "labels")
    )
    return classify_by_perplexity(docs, trusted_docs).drop("row_key")


def repeated_byte_report(
    spark: SparkSession, tables: str, length: int = 200
) -> DataFrame:
    """Report per-document results of removing all duplicate substrings of at least ``length`` bytes."""
    return remove_repeated_bytes(
        read_corpus_table(spark, tables).select("doc_id", "text"), length
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        _N_REMOVED_EXPR,
        "bigint(size(spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def rule_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Classify each document by the weighted votes of the quality rules."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return apply_quality_rules(read_corpus_table(spark, tables)).select(
        "doc_id", *count_columns, "base_failed", "kept", "quality"
    )


def nearest_embeddings(
    spark: SparkSession, tables: str, k: int = 20, every: int = 20, scale: int = 64
) -> DataFrame:
    """Find the top ``k`` matches among all embeddings for each one whose id is a multiple of ``every``.

    Components are quantized by multiplying by ``scale`` and rounding down, so scores are exact integers.
    """
    quantized = transform("embedding", lambda component: floor(component * scale))
    vectors = filter_valid_vectors(
        read_corpus_table(spark, tables, "embeddings")
    ).withColumn("embedding", quantized)
    return find_top_k_matches(vectors.filter(col("vec_id") % every == 0), vectors, k)


def sampled_segmentations(
    spark: SparkSession,
    tables: str,
    tokenizer_dir: str | None = None,
    alpha: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Sample a SentencePiece segmentation of each document, and check that it decodes to the original text."""
    vocabulary = read_piece_vocabulary(
        resolve_tokenizer_path(SENTENCE_PIECES, tokenizer_dir)
    )
    decoded = decode_pieces(
        sample_pieces(read_corpus_table(spark, tables), vocabulary, alpha, seed),
        vocabulary,
    )
    lossless = (col("row_key") == row_key()).alias("lossless")
    return decoded.select(
        "doc_id",
        array_size("piece_ids").cast("long").alias("n_pieces"),
        lossless,
        "piece_ids",
    )


def near_copy_components(
    spark: SparkSession, tables: str, n_words: int = 3, percent: int = 90
) -> DataFrame:
    """Label each document with the minimum id in its connected component of near-duplicates."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, tables), n_words, percent
    ).drop("row_key", "kept")


def repeated_phrase_report(
    spark: SparkSession, tables: str, length: int = 13
) -> DataFrame:
    """Report per-document results of removing phrases that appear in an earlier document."""
    deduplicated = remove_repeated_phrases(
        read_corpus_table(spark, tables).select("doc_id", "text"), length
    )
    normalized_text = trim(regexp_replace("kept_text", r"\s{2,}|[\t-\r]", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        expr(_N_REMOVED_EXPR),
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def packed_sequences(
    spark: SparkSession,
    tables: str,
    tokenizer_dir: str | None = None,
    capacity: int = 2048,
) -> DataFrame:
    """Pack all documents into as few training sequences as possible, and report each chunk's placement."""
    return build_packing_plan(read_corpus_table(spark, tables), tokenizer_dir, capacity)


def shared_openings(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Report how many conversations share each prefix, and how many words that saves.

    If ``out`` is set, write the trie to ``<out>/nodes`` (including each node's last turn) and ``<out>/endings``.
    """
    trie = build_prefix_trie(turns := read_corpus_table(spark, tables, "conversations"))
    if out:
        publish(with_last_turns(trie.nodes, turns), f"{out}/nodes")
        publish(trie.endings, f"{out}/endings")
    return _build_node_report(trie)


def tokenizer_agreement(
    spark: SparkSession,
    tables: str,
    tokenizer_dir: str | None = None,
    a: str = BYTE_TOKENIZER,
    b: str = SENTENCE_PIECES,
    out: str | None = None,
) -> DataFrame:
    """Align tokenizers ``a`` and ``b`` on each document, and score its token links by corpus frequency.

    If ``out`` is set, write the aligned token groups to ``<out>/aligned`` and the id map to ``<out>/vocabulary_map``.
    """
    tokenizers = [
        read_tokenizer(resolve_tokenizer_path(name, tokenizer_dir)) for name in (a, b)
    ]
    tokens = align_tokens(read_corpus_table(spark, tables), *tokenizers)
    aligned = (
        publish(tokens, f"{out}/aligned") if out else stored(tokens.drop("row_key"))
    )
    link_counts = count_token_links(aligned)
    if out:
        publish(build_vocabulary_map(link_counts, *tokenizers), f"{out}/vocabulary_map")
    scored = score_links(with_fingerprints(aligned), link_counts)
    return scored.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def language_predictions(
    spark: SparkSession, tables: str, max_examples: int = 20_000, out: str | None = None
) -> DataFrame:
    """Train a classifier on at most ``max_examples`` documents, and predict every document's language.

    A third of the documents are held out from training, based on a checksum of their id. If ``out`` is set,
    save the model to ``<out>/classifier`` for use by ``language_labels``.
    """
    docs = read_corpus_table(spark, tables)
    held_out = expr("crc32(string(doc_id)) % 3 <=> 1")
    classifier = train_language_classifier(docs.filter(~held_out), max_examples)
    if out:
        save_language_classifier(spark, f"{out}/classifier", classifier)
    return identify_languages(docs, classifier).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def language_labels(spark: SparkSession, tables: str, classifier: str) -> DataFrame:
    """Predict each document's language with a saved ``classifier``. No ``lang`` column is required."""
    return identify_languages(
        read_corpus_table(spark, tables), load_language_classifier(spark, classifier)
    )
