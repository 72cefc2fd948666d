"""Topic mixtures (latent Dirichlet allocation) over cluster labels used as word counts."""

from __future__ import annotations

from pyspark.ml.clustering import LDA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivelens.session import ensure_checkpoint_dir


def topic_mixtures(docs: DataFrame, counts_col: str, k: int, seed: int = 42, max_iter: int = 20) -> DataFrame:
    """Fit LDA with ``k`` topics and symmetric priors 1/k; add ``topics`` (k weights per row).

    Counts are clipped at 0 (noise labels count as 0). A row whose counts are all zero
    carries no evidence and gets equal weights.
    """
    counts = F.transform(counts_col, lambda c: F.greatest(c.cast("double"), F.lit(0.0)))
    ensure_checkpoint_dir(docs.sparkSession)
    # Stored once, as every step of the fit reads all rows again.
    prepared = docs.withColumn("_counts", counts).checkpoint().withColumn("features", array_to_vector("_counts"))
    lda = LDA(k=k, seed=seed, maxIter=max_iter, optimizer="online", subsamplingRate=1.0,
              docConcentration=[1.0 / k], topicConcentration=1.0 / k, learningOffset=10.0,
              topicDistributionCol="_dist", featuresCol="features")
    model = lda.fit(prepared)
    scored = model.transform(prepared)
    total = F.aggregate("_counts", F.lit(0.0), lambda a, v: a + v)
    uniform = F.array_repeat(F.lit(1.0 / k), k)
    dist = vector_to_array("_dist")
    norm = F.aggregate(dist, F.lit(0.0), lambda a, v: a + v)
    weights = F.when((total == 0) | (norm <= 0), uniform).otherwise(F.transform(dist, lambda v: v / norm))
    return scored.withColumn("topics", weights).drop("_counts", "features", "_dist")
