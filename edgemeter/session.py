"""Where jobs keep durable intermediate data and outputs.

Jobs that cut lineage or write outputs use the shared folder named by the
session's ``spark.checkpoint.dir``. On a cluster this must be storage every
executor can reach (HDFS, object storage), so the job refuses to invent a
folder there. Only a local-mode session without the setting gets one, beside its
warehouse tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, registered with the SparkContext."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(_CONF_KEY, None) or sc.getConf().get(_CONF_KEY, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{_CONF_KEY} is not set; point it at a folder shared by all executors"
            )
        configured = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/edgemeter-checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder under the shared folder, unique to this call."""
    return f"{shared_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def native_address(uri: str) -> str:
    """The address under which Arrow knows a folder that Spark names by a Hadoop connector.

    S3 connectors (``s3a``, ``s3n``) and Azure's older one (``wasb``, ``wasbs``) have names
    of their own. Arrow takes credentials and regions from the environment of the
    workers, not from Spark's settings.
    """
    scheme, mark, rest = uri.partition("://")
    if scheme in ("s3a", "s3n"):
        return f"s3{mark}{rest}"
    if scheme in ("wasb", "wasbs"):
        host, slash, path = rest.partition("/")
        return f"{scheme.replace('wasb', 'abfs')}{mark}{host.replace('.blob.', '.dfs.')}{slash}{path}"
    return uri


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and truncate its plan.

    Used between iterations of iterative jobs so that a lost executor costs one
    step, not a replay of the whole iteration history.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
