"""Plans for model training, persistence and scoring."""

from pyspark.sql import DataFrame, SparkSession

from rollcall.learning import country, person_match, regions
from rollcall.learning.unusual_batches import EnvelopeModel
from rollcall.plans.scratch import new_store
from rollcall.sources.export import Export


def location_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the stored people into twelve geographic regions."""
    return regions.assign_regions(Export(spark, folder).documents())


def learn_person_match(spark: SparkSession, folder: str) -> DataFrame:
    """Train the person matcher and return the match probability for each document pair under review."""
    export = Export(spark, folder)
    return person_match.train_person_matcher(
        export.read("match_reviews"), export.documents(), new_store(spark)
    )


def learn_missing_country(spark: SparkSession, folder: str) -> DataFrame:
    """Train the country classifier and predict a country for every account, including those without one."""
    return country.train_country_classifier(
        Export(spark, folder).documents(), new_store(spark)
    )


def learn_unusual_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Fit an anomaly detection model on the archive and score each topic message, flagging outliers with a reason."""
    export = Export(spark, folder)
    model = EnvelopeModel.fit(export.archive_lines())
    model.save(new_store(spark))
    return model.score(export.messages())
