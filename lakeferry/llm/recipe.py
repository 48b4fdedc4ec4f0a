"""Corpus preparation settings and helpers shared by the queries and the pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.llm.mixing import Mixer, assign_round_robin_weights
from lakeferry.llm.toxicity import ToxicityModel
from lakeferry.llm.toxicity_training import fit_toxicity
from lakeferry.sources.tables import Tables

SOURCE_WEIGHTS = (5, 2, 1)
# The size of the mix, as a multiple of the corpus size.
MIX_BUDGET = 1.5
LABEL_FOLDS = 5

# Session config for the surrogate secret key. The default is public, so use it only for testing.
SURROGATE_SECRET_CONF = "spark.lakeferry.surrogate.secret"
_DEFAULT_SURROGATE_KEY = "lakeferry-trial"


def is_held_out() -> Column:
    """Return whether `doc_id` is in the fold held out for model evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % LABEL_FOLDS == 0


def train_toxicity_model(docs: DataFrame, tables: Tables) -> ToxicityModel:
    """Train a model on the documents in the `labels` table, excluding the held-out fold."""
    return fit_toxicity(docs, tables.read("labels").where(~is_held_out()))


def compute_mix_targets(mixer: Mixer) -> DataFrame:
    weights = assign_round_robin_weights(mixer.sources, SOURCE_WEIGHTS)
    return mixer.targets(weights, MIX_BUDGET * mixer.total_size)


def get_surrogate_key(spark: SparkSession) -> str:
    return spark.conf.get(SURROGATE_SECRET_CONF, _DEFAULT_SURROGATE_KEY)
