"""A versioned history of the standards (a type 2 slowly changing dimension)."""

from pyspark.sql import DataFrame, SparkSession

from taktline.config import DEFAULT_CONFIG, PlantConfig
from taktline.incremental.tables import PartitionedTable
from taktline.operators.standards import (
    add_standard_keys,
    select_standard_revisions,
    standard_versions,
)

_PLACEHOLDER_DATE = "DATE '1970-01-05'"
_VALUE_FIELDS = (
    "row_seq bigint, part_name string, gph double, mul double, divisor double"
)
_REVISIONS_SCHEMA = f"standard_key string, loaded_at timestamp_ntz, {_VALUE_FIELDS}"
_VERSIONS_SCHEMA = f"""standard_key string, version_no int, {_VALUE_FIELDS},
                valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean"""


class StandardHistory:
    """The SCD type 2 table in ``<folder>/history``, backed by a table of all revisions received.

    Because all revisions are retained, deliveries may be replayed, overlap or arrive out of order. A key's
    revisions must share a partition regardless of their dates, so both tables use a single period.
    """

    def __init__(
        self, spark: SparkSession, folder: str, config: PlantConfig = DEFAULT_CONFIG
    ):
        self._config = config
        self._history = PartitionedTable(
            spark,
            f"{folder}/history",
            _VERSIONS_SCHEMA,
            "standard_key",
            _PLACEHOLDER_DATE,
            config,
        )
        self._revisions = self._history.backed_by(_REVISIONS_SCHEMA, standard_versions)

    def is_empty(self) -> bool:
        """Return True if nothing has been merged yet."""
        return self._revisions.journal.last_delivery() < 0

    def merge(self, standards: DataFrame) -> None:
        """Merge a delivery of raw standards, recomputing versions only for buckets with new revisions."""
        revisions = select_standard_revisions(
            add_standard_keys(standards, self._config)
        )
        new_revisions = self._revisions.unstored(
            revisions, ["standard_key", "loaded_at", "row_seq"]
        )
        self._revisions.merge(new_revisions, new_revisions.unionByName)

    def read(self) -> DataFrame:
        """Return the stored history."""
        return self._history.read()
