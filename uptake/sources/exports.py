"""Published result files, consumed by the dashboard and the offer tool.

Each export is written in Spark's standard layout, as a folder of part files. Reading also supports
a single file of the same name.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from uptake.sources.filesystem import require_complete_write
from uptake.sources.replacing import current_path, replacing
from uptake.sources.tables import column_types

_CSV_WITH_HEADER = {
    "format": "csv",
    "header": True,
    "escape": '"',
    "enforceSchema": False,
}
_JSON_OBJECT = {"format": "json", "multiLine": True, "ignoreNullFields": False}


@dataclass(frozen=True)
class Export:
    """A dataset with a fixed name in an output folder. The file extension determines its format."""

    name: str
    schema: str

    def write(self, df: DataFrame, folder: str) -> DataFrame:
        """Overwrite the export with the schema's columns from `df`, and return the written data.

        Sort order is preserved when the part files are read in file name order. If the write
        fails, the previous export is left intact.
        """
        with replacing(df.sparkSession, folder) as staging_path:
            writer = df.select(*column_types(self.schema)).write
            writer.save(f"{staging_path}/{self.name}", **self._options)
        return self.read(df.sparkSession, folder)

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the export. Mismatched headers or malformed values cause errors instead of nulls."""
        path = current_path(spark, f"{folder}/{self.name}")
        require_complete_write(spark, path)
        return spark.read.schema(self.schema).load(
            path, mode="FAILFAST", **self._options
        )

    @property
    def _options(self) -> dict:
        return _JSON_OBJECT if self.name.endswith(".json") else _CSV_WITH_HEADER


SCORES = Export(
    "scored_accounts.csv",
    "account_id bigint, score double, segment string, shap_1_name string, shap_1_value double, "
    "shap_2_name string, shap_2_value double, shap_3_name string, shap_3_value double",
)
TARGETS = Export("targeting_list.csv", SCORES.schema)
FUNNEL = Export(
    "funnel.csv",
    "accounts_opened bigint, active_accounts bigint, eligible_accounts bigint, "
    "adopted_accounts bigint",
)
IMPORTANCE = Export("global_importance.csv", "feature string, mean_abs_shap double")
METRICS = Export(
    "metrics.json",
    "lr_auc_roc double, lr_pr_auc double, gbt_auc_roc double, gbt_pr_auc double",
)
VALIDATION = Export(
    "validation.csv",
    "model string, bucket_no int, accounts bigint, positives bigint, mean_score double, "
    "observed_rate double, auc_roc double, pr_auc double, trees_win_pr_auc boolean",
)
OFFERS = Export(
    "offer_list.csv",
    "target_rank bigint, account_id bigint, score double, segment string, main_driver string",
)
OFFER_CHANGES = Export(
    "offer_changes.csv",
    "account_id bigint, list_change string, old_score double, new_score double, "
    "target_rank bigint, main_driver string",
)


class Outputs(NamedTuple):
    """The published datasets that feed the dashboard."""

    scores: DataFrame
    funnel: DataFrame
    importance: DataFrame
    metrics: DataFrame


def read_outputs(spark: SparkSession, folder: str) -> Outputs:
    """Read the four published results."""
    published = (SCORES, FUNNEL, IMPORTANCE, METRICS)
    return Outputs(*[export.read(spark, folder) for export in published])
