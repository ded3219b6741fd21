"""deskroute: learn who should handle a service-desk ticket, and route tickets at scale.

The library cleans free-text ticket descriptions, turns them into hashed TF-IDF
features, trains and cross-validates naive Bayes, decision-tree, random-forest and
one-vs-rest routers with Spark MLlib, reports their quality, stores them as
versioned models, and assigns each incoming ticket to an office with a confidence
value, either over a table or over a Structured Streaming source whose model can be
replaced without a restart.

Every public job takes DataFrames (or table paths) and returns DataFrames; nothing
is collected to the driver except bounded things such as label lists, stop lists
and fitted model parameters.
"""

ALGORITHMS = ("naive-bayes", "decision-tree", "random-forest", "one-vs-rest")
DEFAULT_ALGORITHM = "naive-bayes"
NUM_BUCKETS = 10_000
DEFAULT_SEED = 20240101

__all__ = ["ALGORITHMS", "DEFAULT_ALGORITHM", "NUM_BUCKETS", "DEFAULT_SEED"]
