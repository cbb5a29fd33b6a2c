"""Durable checkpoints that let a restarted job skip completed pipeline stages."""

import json
import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64, zeroifnull
from pyspark.sql.types import StructType

from martwright.sources.filesystem import FileSystem


def materialize_stage(
    compute: Callable[[], DataFrame], inputs: Sequence[DataFrame], checkpoint_dir: str
) -> DataFrame:
    """Read a Parquet checkpoint from ``checkpoint_dir``, creating it with ``compute`` if missing.

    ``inputs`` must be direct scans of the stage's input files. A checkpoint is reused only if it is
    complete and those files have the same paths, sizes and modification times. Code or config
    changes are not detected and require a new directory. Each attempt writes to a new path, and
    nothing is deleted.
    """
    spark = inputs[0].sparkSession
    fs = FileSystem(spark, checkpoint_dir)
    manifest_path = f"{checkpoint_dir}/finished-{_fingerprint_inputs(inputs)}.json"
    try:
        manifest = json.loads(fs.read_note(manifest_path))
    except json.JSONDecodeError:
        # The manifest is missing or its write was interrupted.
        result = compute()
        manifest = {"table": uuid.uuid4().hex, "schema": result.schema.jsonValue()}
        result.write.parquet(f"{checkpoint_dir}/{manifest['table']}")
        fs.write_note(manifest_path, json.dumps(manifest))
    reader = spark.read.schema(StructType.fromJson(manifest["schema"]))
    return reader.parquet(f"{checkpoint_dir}/{manifest['table']}")


def _fingerprint_inputs(scans: Sequence[DataFrame]) -> str:
    """Hash the path, size and modification time of each file with rows. Reads no data columns."""

    def hash_file_metadata(scan: DataFrame) -> DataFrame:
        metadata = scan.metadataColumn("_metadata")
        fields = (
            metadata["file_path"],
            metadata["file_size"],
            metadata["file_modification_time"],
        )
        return scan.select(xxhash64(*fields).alias("stamp"))

    file_hashes = reduce(DataFrame.union, map(hash_file_metadata, scans)).distinct()
    return file_hashes.agg(F.hex(zeroifnull(bit_xor("stamp")))).first()[0]
