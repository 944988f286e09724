"""Score pages by their similarity to blacklisted pages."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    col,
    concat,
    count,
    lit,
    log10,
    pmod,
    regexp_extract_all,
    regexp_replace,
    xxhash64,
    zeroifnull,
)

from viewtally.functions import clock
from viewtally.operators.views import sum_views, select_valid_views
from viewtally.schemas import PAGE_KEY
from viewtally.storage.scratch import materialize

_NUM_HASH_FEATURES = 1 << 14


def score_blacklist_candidates(
    fact: DataFrame, blacklist: DataFrame, held_out_percent: int = 25
) -> DataFrame:
    """Predict a ``score`` from 0 to 1 for every title, using ``listed`` as the label.

    Fits a logistic regression on title tokens, title shape and traffic features. Titles marked
    ``held_out`` are selected by hash and excluded from training so they can be used for evaluation.
    """
    title_stats = (
        select_valid_views(fact)
        .groupBy(*PAGE_KEY)
        .agg(
            sum_views(),
            count("*").alias("rows"),
            bit_or(clock.hour_bit()).alias("hours"),
        )
        .groupBy("page")
        .agg(
            sum_views(),
            F.sum("rows").alias("rows"),
            count("*").alias("domains"),
            bit_count(bit_or("hours")).alias("hours_of_day"),
        )
    )
    blacklisted_titles = blacklist.select("page", lit(True).alias("listed")).distinct()
    labelled = (
        title_stats.join(blacklisted_titles, "page", "left")
        .fillna({"listed": False})
        .withColumn("held_out", pmod(xxhash64("page"), lit(100)) < held_out_percent)
        .withColumn("label", col("listed").cast("double"))
    )
    output_cols = ["page", "views", "listed", "held_out"]
    pages = materialize(
        _with_features(labelled).select(*output_cols, "label", "features")
    )
    train_df = pages.filter(~col("held_out"))
    base_rate = train_df.agg(zeroifnull(avg("label"))).first()[0]
    if base_rate in (0, 1):
        return pages.select(*output_cols, lit(base_rate).alias("score"))

    # Disable standardization so regularization shrinks the weights of the many rare tokens.
    classifier = LogisticRegression(
        regParam=1e-3, standardization=False, maxIter=30, tol=1e-4
    )
    score = vector_to_array("probability")[1].alias("score")
    return classifier.fit(train_df).transform(pages).select(*output_cols, score)


def _with_features(pages: DataFrame) -> DataFrame:
    traffic_features = {
        "log_views": log10("views"),
        "log_views_per_row": log10(col("views") / col("rows")),
        "log_domains": log10("domains"),
        "day_coverage": col("hours_of_day") / clock.HOURS_PER_DAY,
    }
    features_df = pages.withColumns(
        {"tokens": _tokenize_title(col("page")), **traffic_features}
    )
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="text", numFeatures=_NUM_HASH_FEATURES, binary=True
    )
    assembler = VectorAssembler(
        inputCols=["text", *traffic_features], outputCol="features"
    )
    return assembler.transform(hashing_tf.transform(features_df))


def _tokenize_title(page: Column) -> Column:
    """Extract words, symbols and shape trigrams. ``tools/Page7.php`` has the shape ``a/Aa9.a``."""
    shape = page
    for pattern, symbol in (
        (r"[\p{L}\p{M}&&[^\p{Lu}]]++", "a"),
        (r"\p{Lu}++", "A"),
        (r"\p{N}++", "9"),
    ):
        shape = regexp_replace(shape, pattern, symbol)
    padded_shape = concat(lit("^"), shape, lit("$"))
    return concat(
        regexp_extract_all(page, lit(r"\p{L}++|[^\p{L}\p{N}]"), 0),
        regexp_extract_all(padded_shape, lit(r"(?s)(?=(...))"), 1),
    )
