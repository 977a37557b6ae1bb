"""Named queries that apply each corpus operator to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dueline.llm import (
    chat,
    exact_dedup,
    main_text,
    mixing,
    packing,
    quality,
    secret_scan,
    top_k,
)
from dueline.llm.jaccard import JaccardJoin
from dueline.llm.page_layouts import generate_synthetic_pages
from dueline.llm.suffix_dedup import remove_duplicate_substrings
from dueline.llm.tasks import repartition_small_input
from dueline.llm.tokens import tokenizer_path
from dueline.workspace import store, store_and_measure

SOURCE_WEIGHTS = (5, 2, 1)
MIN_QUALITY = 0.3
END_OF_DOCUMENT_ID = 2


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of every 100th vector by quantized inner product."""
    embeddings = read(spark, data_dir, "embeddings")
    vectors = top_k.quantize_vectors(embeddings, "vec_id", "embedding", scale=1024)
    neighbours = top_k.top_k(
        vectors.filter("id % 100 = 0"), vectors, 10, exclude_own_id=True
    )
    return neighbours.withColumnRenamed("id", "vec_id")


def standard_mix(documents: DataFrame) -> mixing.Mix:
    """Build a corpus-sized mix with source weights 5, 2 and 1 assigned round-robin."""
    return mixing.Mix(
        repartition_small_input(documents), mixing.weight_round_robin(SOURCE_WEIGHTS)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the standard mix, with its source's target."""
    copies = standard_mix(read(spark, data_dir, "documents")).copies()
    sampled_size = (F.col("size") * F.col("copies")).alias("taken")
    return copies.select(
        "doc_id", "size", "source_size", "target", sampled_size, "source", "copies"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing previously seen substrings of 100 bytes or more."""
    return remove_duplicate_substrings(
        read(spark, data_dir, "documents"), min_length=100
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.array_size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.9 on three-word shingles."""
    return JaccardJoin(
        read(spark, data_dir, "documents"), words=3, threshold=0.9
    ).groups()


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as one masked training example per participant."""
    turns = read(spark, data_dir, "conversations")
    return chat.render_perspectives(turns, tokenizer_path("byte_bpe_50k.tiktoken"))


def standard_pieces(documents: DataFrame) -> DataFrame:
    """Pack documents into sequences of 4,096 tokens, and list the pieces with their checksums."""
    sequences = packing.pack_documents(
        documents, tokenizer_path("word_bpe_49k.json"), END_OF_DOCUMENT_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return packing.explode_pieces(sequences).select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the cost-balanced training sequences."""
    return standard_pieces(read(spark, data_dir, "documents")).drop("ids")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing menus, adverts, comments and markup."""
    text = main_text.extract_main_text(main_text.fit(generate_synthetic_pages(spark)))
    pages = repartition_small_input(read(spark, data_dir, "pages")).select(
        "page_id", "url", text.alias("text")
    )
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the secret spans in each document, with counts and a checksum for the fixed patterns.

    A fixed pattern's span covers the full match, so an assignment's span includes the name.
    """

    def to_sortable_span(finding: Column) -> Column:
        kind_order = F.array_position(F.lit(list(secret_scan.KINDS)), finding.kind)
        span = F.concat_ws(":", finding.kind, finding.match_start, finding.end)
        return F.struct(finding.match_start, kind_order, span.alias("span"))

    def format_spans(findings: Column) -> Column:
        spans = F.sort_array(F.transform(findings, to_sortable_span))["span"]
        return F.array_join(spans, ",")

    def filter_findings(*kinds: str) -> Column:
        return F.filter("found", lambda finding: finding.kind.isin(*kinds))

    documents = repartition_small_input(read(spark, data_dir, "documents"))
    fixed_patterns = secret_scan.FIXED_PATTERNS
    return secret_scan.with_findings(documents, "doc_id").select(
        "doc_id",
        *(
            F.array_size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in fixed_patterns
        ),
        F.sha2(format_spans(filter_findings(*fixed_patterns)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("found")).alias("spans"),
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def quality_network(spark: SparkSession, data_dir: str) -> quality.Network:
    """Train the quality classifier on the labels table, excluding a 20% holdout set."""
    labels = read(spark, data_dir, "labels").filter(~_is_held_out())
    return quality.fit(
        read(spark, data_dir, "documents"),
        labels.selectExpr("doc_id", "quality AS label"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality and whether it meets ``MIN_QUALITY``."""
    score = quality.score(quality_network(spark, data_dir))
    scored = repartition_small_input(read(spark, data_dir, "documents")).select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates.

    The corpus is loaded into a new index in two batches. The batch with the larger ids goes first,
    so the largest id is retained for each distinct text.
    """
    digests, id_stats = store_and_measure(
        exact_dedup.digests(read(spark, data_dir, "documents")), mean=F.avg("doc_id")
    )
    index = exact_dedup.DigestIndex.temporary(spark)
    is_above_mean = F.coalesce(F.col("doc_id") > F.lit(id_stats["mean"]), F.lit(False))
    for batch_filter in (is_above_mean, ~is_above_mean):
        index.add(digests.filter(batch_filter))
    group_sizes = digests.groupBy("digest").agg(F.count("*").alias("group_size"))
    # Materialize first: heavily duplicated texts skew the join key, and Spark only splits skewed
    # partitions when joining two plain tables.
    groups = store(group_sizes.join(index.entries, "digest"))
    return digests.join(groups, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
