"""Learned helpers over cleaned listings: a property-type classifier for
titles, and a sale-price estimate to flag mispriced listings.

Both hold out listings whose id ends in the digit 0 as the test set and
train on the others.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import FeatureHasher, HashingTF, IndexToString, NGram, RegexTokenizer, SQLTransformer, StringIndexer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immostar.operators.lookup import attach_scalars, join_stats
from immostar.plans.listings import SALE
from immostar.sources.listings import read_clean_listings


def is_test_row(id_col: str = "annonce_id"):
    """The held-out rows: ids ending in the digit 0."""
    return F.col(id_col).endswith("0")


# ---------------------------------------------------------------- type from title


def title_features(num_features: int = 1 << 18) -> Pipeline:
    """Words and word pairs of the lower-cased title (Unicode letters and
    digits), hashed into a sparse vector: no vocabulary to collect, so it
    scales with the table. Case never changes the features."""
    tokens = RegexTokenizer(inputCol="titre", outputCol="_words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True)
    pairs = NGram(n=2, inputCol="_words", outputCol="_pairs")
    joined = SQLTransformer(statement="SELECT *, concat(_words, _pairs) AS _terms FROM __THIS__")
    tf = HashingTF(inputCol="_terms", outputCol="_features", numFeatures=num_features)
    return Pipeline(stages=[tokens, pairs, joined, tf])


def learn_type_from_title_of(clean: DataFrame) -> DataFrame:
    """Train a multinomial naive Bayes (one aggregation pass) on the training
    titles and label every held-out title with a type seen in training."""
    rows = clean.select("annonce_id", "titre", "type_bien").where(F.col("titre").isNotNull())
    train = rows.where(~is_test_row() & F.col("type_bien").isNotNull())
    test = rows.where(is_test_row())
    feats = title_features().fit(train)
    indexer = StringIndexer(inputCol="type_bien", outputCol="_label").fit(train)
    nb = NaiveBayes(featuresCol="_features", labelCol="_label", predictionCol="_pred", modelType="multinomial", smoothing=0.5)
    model = nb.fit(indexer.transform(feats.transform(train)))
    to_label = IndexToString(inputCol="_pred", outputCol="type_predit", labels=indexer.labels)
    scored = to_label.transform(model.transform(feats.transform(test)))
    return scored.select("annonce_id", "type_bien", "type_predit")


def learn_type_from_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out listings with their true type and the type predicted from
    the title alone."""
    clean = read_clean_listings(spark, data_dir)
    return learn_type_from_title_of(clean)


# ---------------------------------------------------------------- sale price estimate

PLACE_AND_TYPE = ("ville", "quartier", "type_bien", "ville_type", "quartier_ville")
NUMBERS = ("surface", "nb_chambres", "nb_salles_bain", "etage", "annee_construction")


def price_inputs(sales: DataFrame) -> DataFrame:
    """The model's inputs: place and type, alone and combined, the logarithm
    of the surface, rooms, floor and build year in decades from 2000, and per
    missing number a flag that names the property type."""
    kind = F.coalesce("type_bien", F.lit(""))
    city = F.coalesce("ville", F.lit(""))
    scaled = {
        "surface": F.when(F.col("surface") > 0, F.log("surface")),
        "annee_construction": (F.col("annee_construction") - 2000) / 10,
    }
    numbers = [scaled.get(c, F.col(c)).cast("double").alias(c) for c in NUMBERS]
    rows = sales.select(
        "annonce_id", "prix", "ville", "quartier", "type_bien",
        F.concat_ws("|", city, kind).alias("ville_type"),
        F.concat_ws("|", city, F.coalesce("quartier", F.lit(""))).alias("quartier_ville"),
        *numbers,
    )
    return rows.select("*", *[F.when(F.col(c).isNull(), kind).alias(f"sans_{c}") for c in NUMBERS])


def with_typical_numbers(sales: DataFrame, train: DataFrame) -> DataFrame:
    """Missing numbers become the mean of the training sales of the property
    type, or of all where the type has none."""
    means = lambda mark: [F.avg(c).alias(f"{mark}{c}") for c in NUMBERS]
    out = join_stats(sales, train.groupBy("type_bien").agg(*means("_type_")), ["type_bien"])
    out = attach_scalars(out, train.agg(*means("_all_")))
    filled = {c: F.coalesce(c, f"_type_{c}", f"_all_{c}") for c in NUMBERS}
    return out.withColumns(filled).select(*sales.columns)


def estimate_listing_price_of(clean: DataFrame, num_features: int = 1 << 14) -> DataFrame:
    """Estimate held-out sales by a linear regression of the price's logarithm
    on all inputs. Names are hashed, so no vocabulary is collected."""
    sales = price_inputs(clean.where((F.col("transaction") == SALE) & (F.col("prix") > 0)))
    sales = with_typical_numbers(sales, sales.where(~is_test_row()))
    inputs = [*PLACE_AND_TYPE, *NUMBERS, *[f"sans_{c}" for c in NUMBERS]]
    hasher = FeatureHasher(inputCols=inputs, outputCol="_features", numFeatures=num_features)
    regression = LinearRegression(featuresCol="_features", labelCol="_log", predictionCol="_pred", regParam=1e-4, solver="l-bfgs")
    train = hasher.transform(sales.where(~is_test_row())).select("_features", F.log("prix").alias("_log"))
    scored = regression.fit(train).transform(hasher.transform(sales.where(is_test_row())))
    res = scored.select("annonce_id", "prix", F.exp("_pred").alias("prix_estime"))
    return res.withColumn("ecart_pct", F.lit(100.0) * F.abs(F.col("prix_estime") - F.col("prix")) / F.col("prix"))


def estimate_listing_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out sales with their asked price, the estimate and the gap in
    percent."""
    return estimate_listing_price_of(read_clean_listings(spark, data_dir))
