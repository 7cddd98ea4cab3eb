"""K-means segmentation of loans by debt, amounts and income."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, replace

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import MaxAbsScaler, StandardScaler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanrisk.feature_sets import CORE4, FeatureSet
from loanrisk.functions.split import SEED
from loanrisk.models.base import FEATURES_COLUMN, with_feature_vector
from loanrisk.runtime.files import HadoopFileSystem
from loanrisk.sources.store import Draft, Version

N_SEGMENTS = 2
MAX_ITERATIONS = 100
MAX_STARTS = 10

# K-means has converged when no centroid moves by more than this many standard deviations.
TOLERANCE = 1e-3

_ARTIFACT = "segmentation"
_MODEL_FILE = "segmentation.json"


@dataclass(frozen=True)
class Segmentation:
    """K-means model with its standardization statistics. ``centres`` are in original units, largest segment first."""

    features: list[str]
    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        feature_set: FeatureSet = CORE4,
        n_segments: int = N_SEGMENTS,
    ) -> Segmentation:
        """Fit k-means on complete encoded rows. If all rows are identical, the result has a single segment."""
        if df.isEmpty():
            raise ValueError(f"no row is usable for the feature set {feature_set.name}")
        # Scale by the maximum absolute value first so that extreme values do not overflow the variance.
        vectors = with_feature_vector(df, feature_set)
        max_abs_scaler = MaxAbsScaler(inputCol=FEATURES_COLUMN, outputCol="shrunk").fit(
            vectors
        )
        scaled = max_abs_scaler.transform(vectors)
        max_abs = max_abs_scaler.maxAbs.toArray()
        scaler = StandardScaler(
            withMean=True, inputCol="shrunk", outputCol="standardized"
        ).fit(scaled)
        means = scaler.mean.toArray() * max_abs
        stddevs = scaler.std.toArray() * max_abs
        # In rare cases, random initialization picks only one distinct point. Retry with another seed.
        for seed in range(SEED, SEED + MAX_STARTS):
            kmeans = KMeans(
                featuresCol="standardized",
                k=n_segments,
                maxIter=MAX_ITERATIONS,
                tol=TOLERANCE,
                seed=seed,
            )
            centres = kmeans.fit(scaler.transform(scaled)).clusterCenters()
            if len(centres) > 1 or not stddevs.any():
                unscaled = [(means + centre * stddevs).tolist() for centre in centres]
                model = cls(
                    list(feature_set.features),
                    means.tolist(),
                    stddevs.tolist(),
                    unscaled,
                )
                return model._largest_first(df)
        raise RuntimeError(
            f"k-means found a single centre among distinct rows in each of {MAX_STARTS} starts"
        )

    def _largest_first(self, df: DataFrame) -> Segmentation:
        sizes = dict(df.groupBy(self.segment()).count().collect())
        order = sorted(
            range(len(self.centres)), key=lambda segment: -sizes.get(segment, 0)
        )
        return replace(self, centres=[self.centres[segment] for segment in order])

    def segment(self) -> Column:
        """Return the index of the centroid nearest to an encoded row, ignoring zero-variance features."""
        distances = F.array(*map(self._squared_distance, self.centres))
        return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")

    def _squared_distance(self, centre: list[float]) -> Column:
        dimensions = zip(self.features, centre, self.deviations)
        deltas = [
            (F.col(name) - coordinate) / stddev
            for name, coordinate, stddev in dimensions
            if stddev
        ]
        return sum((delta * delta for delta in deltas), F.lit(0.0))

    def save(self, draft: Draft) -> None:
        with draft.new_artifact(_ARTIFACT) as folder:
            HadoopFileSystem(draft.spark, folder).publish_text(
                f"{folder}/{_MODEL_FILE}", json.dumps(asdict(self))
            )

    @classmethod
    def load(cls, version: Version) -> Segmentation:
        folder = version.artifact(_ARTIFACT)
        return cls(
            **json.loads(
                HadoopFileSystem(version.spark, folder).read_text(
                    f"{folder}/{_MODEL_FILE}"
                )
            )
        )
