"""Library configuration. Options are Spark settings, so they can be set with ``--conf`` or ``spark.conf.set``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    key: str
    default: str

    def get(self, spark: SparkSession) -> str:
        return spark.conf.get(self.key, self.default)


# URL prefixes of the catalog provider's identifiers.
ID_PREFIX = Setting("spark.citeloom.idPrefix", "https://scholar.example/")
DOI_PREFIX = Setting("spark.citeloom.doiPrefix", "https://doi.example/")
PMID_PREFIX = Setting("spark.citeloom.pmidPrefix", "https://pmid.example/")

# The key in a record's ``ids`` object that holds the record's own id.
OWN_ID_KEY = Setting("spark.citeloom.ownIdKey", "canonical")

# Optional CSV file of lookup requests (request_id, kind, wanted) that overrides the lookup_requests table.
REQUESTS_FILE = Setting("spark.citeloom.requestsFile", "")

# Inputs up to this on-disk size cannot overload a task, so probing them would only add overhead.
SMALL_INPUT_BYTES = Setting("spark.citeloom.smallInputBytes", str(32 << 20))

# Broadcast threshold for the lookup side of a join, in bytes on disk.
BROADCAST_BYTES = Setting("spark.citeloom.broadcastBytes", str(8 << 20))
