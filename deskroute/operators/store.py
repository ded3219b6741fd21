"""Versioned model storage and the release log that publishes models for routing.

Layout under a base folder::

    <base>/<algorithm>/<version>/model      the router's PipelineModel
    <base>/<algorithm>/<version>/stopwords  the stop list, one word per row
    <base>/<algorithm>/<version>/weights    one-vs-rest weights, a row for each class
    <base>/<algorithm>/<version>/trees      the nodes of a tree or forest
    <base>/<algorithm>/<version>/counts     word counts by office, and
    <base>/<algorithm>/<version>/tickets    those of each ticket, if later builds are to update it
    <base>/versions/<version>               an empty file that marks the number as taken
    <base>/releases/                        one Parquet row per save or publication

A save never overwrites: each version number is taken once, also when several builds save
at the same time. The release row that
publishes a version is appended only after the model and stop list are fully written,
so a reader never sees a published version whose files are incomplete.
"""

from __future__ import annotations

import datetime as dt
import threading

import numpy as np
from py4j.protocol import Py4JJavaError
from pyspark.ml import PipelineModel
from pyspark.ml.feature import IndexToString
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskroute.operators.router import Router, check_algorithm
from deskroute.operators.trees import Trees
from deskroute.schemas import RELEASE_SCHEMA


TREE_SCHEMA = "node int, root boolean, feature int, bound double, left int, shares array<double>"

# A local disk checks for an existing file and then creates it, in two steps.
_TAKING_VERSION = threading.Lock()


class ModelStore:
    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    @property
    def release_log(self) -> str:
        return f"{self.base}/releases"

    def releases(self) -> DataFrame:
        """One row per version: its latest release record (publication wins over save)."""
        try:
            log = self.spark.read.schema(RELEASE_SCHEMA).parquet(self.release_log)
        except AnalysisException:
            return self.spark.createDataFrame([], RELEASE_SCHEMA)
        w = Window.partitionBy("version").orderBy(F.col("published_at").desc_nulls_last())
        return log.withColumn("_n", F.row_number().over(w)).where("_n = 1").drop("_n")

    def next_version(self) -> int:
        top = self.releases().agg(F.max("version")).first()[0]
        return int(top or 0) + 1

    def take_version(self) -> int:
        """The next free version number, which no other save gets."""
        return self.take_versions(1)[0]

    def take_versions(self, count: int) -> list[int]:
        """The next ``count`` free version numbers, in order."""
        version, taken = self.next_version(), []
        with _TAKING_VERSION:
            while len(taken) < count:
                if self._create(f"{self.base}/versions/{version}"):
                    taken.append(version)
                version += 1
        return taken

    def _create(self, file: str) -> bool:
        """Create an empty file; False if it exists already."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(file)
        files = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        try:
            files.create(path, False).close()
        except Py4JJavaError as error:
            if "FileAlreadyExists" in error.java_exception.getClass().getName():
                return False
            raise
        return True

    def save(self, router: Router, build_id: int | None = None, publish: bool = True,
             published_at: dt.datetime | None = None) -> int:
        """Write ``router`` as a new version; publish it once the write has completed.

        ``published_at`` back-dates a replayed build to the time it was requested.
        """
        check_algorithm(router.algorithm)
        version = self.take_version()
        rel = self.save_files(router, f"{router.algorithm}/{version}")
        saved_at = published_at or dt.datetime.now(dt.timezone.utc)
        self._append(version, router.algorithm, build_id, rel, saved_at, saved_at if publish else None)
        router.version = version
        return version

    def save_files(self, router: Router, rel_path: str) -> str:
        """Write a router's files under ``rel_path`` without registering a version."""
        path = f"{self.base}/{rel_path}"
        router.model.save(f"{path}/model")
        self.spark.createDataFrame([(w,) for w in router.stopwords], "word string").coalesce(1).write.parquet(
            f"{path}/stopwords"
        )
        if router.weights is not None:
            rows = [(k, column.tolist()) for k, column in enumerate(router.weights.T)]
            self.save_table(self.spark.createDataFrame(rows, "class int, weights array<double>"), f"{rel_path}/weights")
        if router.trees is not None:
            t = router.trees
            columns = t.feature.tolist(), t.bound.tolist(), t.left.tolist(), t.shares.tolist()
            rows = [(k, k < t.roots, *node) for k, node in enumerate(zip(*columns))]
            self.save_table(self.spark.createDataFrame(rows, TREE_SCHEMA).coalesce(1), f"{rel_path}/trees")
        return rel_path

    def save_table(self, table: DataFrame, rel_path: str) -> DataFrame:
        """Keep a table beside a model, such as the counts it was fitted on, and read it back."""
        table.write.parquet(f"{self.base}/{rel_path}")
        return self.read_table(rel_path)

    def read_table(self, rel_path: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.base}/{rel_path}")

    def announce(self, version: int, algorithm: str, rel_path: str, build_id: int | None = None) -> None:
        """Publish a version whose files are complete."""
        now = dt.datetime.now(dt.timezone.utc)
        self._append(version, algorithm, build_id, rel_path, now, now)

    def register(self, releases: DataFrame) -> None:
        """Append release rows (``version, algorithm, build_id, path, saved_at, published_at``)."""
        releases.select(*RELEASE_SCHEMA.fieldNames()).coalesce(1).write.mode("append").parquet(self.release_log)

    def publish(self, version: int) -> None:
        row = self.releases().where(F.col("version") == version).first()
        if row is None:
            raise KeyError(f"no stored model version {version}")
        now = dt.datetime.now(dt.timezone.utc)
        self._append(version, row.algorithm, row.build_id, row.path, row.saved_at, now)

    def _append(self, version, algorithm, build_id, path, saved_at, published_at) -> None:
        row = [(int(version), algorithm, build_id, path, saved_at, published_at)]
        self.spark.createDataFrame(row, RELEASE_SCHEMA).coalesce(1).write.mode("append").parquet(
            self.release_log
        )

    def exists(self, rel_path: str) -> bool:
        try:
            self.spark.read.parquet(f"{self.base}/{rel_path}/stopwords").schema
            return True
        except AnalysisException:
            return False

    def load_path(self, rel_path: str, algorithm: str, version: int | None = None) -> Router:
        path = f"{self.base}/{rel_path}"
        model = PipelineModel.load(f"{path}/model")
        words = [r.word for r in self.spark.read.parquet(f"{path}/stopwords").collect()]
        decoder = model.stages[-1]
        labels = list(decoder.getLabels()) if isinstance(decoder, IndexToString) else []
        num_features = model.stages[1].getNumFeatures()
        router = Router(model, algorithm, labels, sorted(words), num_features, version)
        if algorithm == "one-vs-rest":
            rows = self.read_table(f"{rel_path}/weights").orderBy("class").collect()
            router.weights = np.array([row["weights"] for row in rows]).T
        elif algorithm in ("decision-tree", "random-forest") and len(model.stages) == 4:  # else MLlib's model is a stage
            rows = self.read_table(f"{rel_path}/trees").orderBy("node").collect()
            router.trees = Trees(sum(r["root"] for r in rows), *(np.array([r[name] for r in rows]) for name in ("feature", "bound", "left", "shares")))
        return router

    def load(self, version: int) -> Router:
        row = self.releases().where(F.col("version") == version).first()
        if row is None:
            raise KeyError(f"no stored model version {version}")
        return self.load_path(row.path, row.algorithm, int(row.version))

    def load_named(self, name: str) -> Router | None:
        """Load the newest version stored under ``name`` (an algorithm or ``algorithm/version``).

        Returns None when nothing is stored under that name, so a caller can keep the
        model it already uses.
        """
        rel = self.releases()
        hit = rel.where((F.col("path") == name) | (F.col("algorithm") == name)).orderBy(
            F.col("version").desc()
        ).first()
        if hit is None:
            return None
        return self.load_path(hit.path, hit.algorithm, int(hit.version))

    def current_version(self, at: dt.datetime | None = None) -> int | None:
        """The published version in force at ``at`` (default now)."""
        rel = self.releases().where(F.col("published_at").isNotNull())
        if at is not None:
            rel = rel.where(F.col("published_at") <= F.lit(at))
        top = rel.orderBy(F.col("published_at").desc(), F.col("version").desc()).first()
        return None if top is None else int(top.version)
