"""The model artifacts needed for scoring, fitted together and saved in one folder."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.concurrency import run_concurrently
from riskloom.models import classifier
from riskloom.models.encoding import FeatureEncoder, Scaler
from riskloom.models.isolation_forest import IsolationForest
from riskloom.models.settings import DEFAULT_SETTINGS, ModelSettings
from riskloom.operators.risk import AnomalyRange
from riskloom.sources import files
from riskloom.sources.records import create_local_dataframe, read_record, write_record

_MANIFEST_SCHEMA = "has_forest boolean, has_detector boolean, anomaly_range array<double>, outlier_cutoff double"


@dataclass(frozen=True)
class ModelBundle:
    """The feature encoder, the scaler and one or both models.

    ``anomaly_range`` and ``outlier_cutoff`` describe the anomaly scores of the training data.
    Jobs set them after scoring that data, so that new rows are evaluated on the same scale.
    """

    encoder: FeatureEncoder
    scaler: Scaler
    forest: classifier.Forest | None = None
    detector: IsolationForest | None = None
    anomaly_range: AnomalyRange | None = None
    outlier_cutoff: float | None = None

    @classmethod
    def fit(
        cls,
        training_df: DataFrame,
        encoder: FeatureEncoder,
        settings: ModelSettings = DEFAULT_SETTINGS,
        with_forest: bool = True,
        with_detector: bool = True,
    ) -> "ModelBundle":
        """Fit the scaler, then fit the requested models concurrently."""
        features_df = encoder.transform(training_df)
        scaler = Scaler.fit(features_df).rounded()
        scaled_df = scaler.transform(features_df)
        models = run_concurrently(
            training_df.sparkSession,
            lambda: classifier.fit(scaled_df, settings) if with_forest else None,
            lambda: IsolationForest.fit(scaled_df, settings) if with_detector else None,
        )
        return cls(encoder, scaler, *models)

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``fraud_probability`` and ``anomaly_score``, each only if its model is present.

        Each row is scored independently of other rows and of its labels. Raises
        ``SchemaMismatch`` if a required input column is missing or has the wrong type.
        """
        scored_df = self.scaler.transform(self.encoder.transform(df))
        if self.forest:
            scored_df = classifier.with_probability(
                self.forest, scored_df.drop("fraud_probability")
            )
        if self.detector:
            scored_df = self.detector.with_score(scored_df)
        return scored_df.drop("features")

    def feature_importances(self, spark: SparkSession) -> DataFrame:
        """Return the features ranked by their importance to the classifier."""
        return classifier.get_feature_importances(
            spark, self.forest, self.encoder.names
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the artifacts to a new version inside ``folder``, with the manifest last.

        A version is committed only once its manifest is complete, so an interrupted save leaves
        the previous version intact and in use.
        """
        folder = files.get_next_version_path(spark, folder)
        run_concurrently(
            spark,
            lambda: self.forest and self.forest.write().save(f"{folder}/random_forest"),
            lambda: self.detector
            and self.detector.save(spark, f"{folder}/isolation_forest"),
            lambda: self.encoder.save(spark, f"{folder}/features"),
            lambda: self.scaler.save(spark, f"{folder}/scaler"),
        )
        manifest = (
            bool(self.forest),
            bool(self.detector),
            self.anomaly_range,
            self.outlier_cutoff,
        )
        write_record(
            create_local_dataframe(spark, [manifest], _MANIFEST_SCHEMA),
            f"{folder}/manifest",
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ModelBundle":
        """Load the latest committed version; it scores exactly as it did before saving."""
        latest_path = files.get_latest_version_path(
            spark, folder, f"manifest/{files.SUCCESS_MARKER}"
        )
        if latest_path is None:
            raise FileNotFoundError(f"there are no saved models in {folder}")
        folder = latest_path
        manifest = read_record(spark, f"{folder}/manifest", _MANIFEST_SCHEMA).first()
        load_forest = partial(classifier.Forest.load_from, spark)
        load_detector = partial(IsolationForest.load, spark)
        artifacts = run_concurrently(
            spark,
            lambda: FeatureEncoder.load(spark, f"{folder}/features"),
            lambda: Scaler.load(spark, f"{folder}/scaler"),
            lambda: (
                load_forest(f"{folder}/random_forest") if manifest.has_forest else None
            ),
            lambda: (
                load_detector(f"{folder}/isolation_forest")
                if manifest.has_detector
                else None
            ),
        )
        anomaly_range = manifest.anomaly_range and AnomalyRange(*manifest.anomaly_range)
        return cls(*artifacts, anomaly_range, manifest.outlier_cutoff)
