"""Readers for input tables stored as ``<name>.parquet`` or ``<name>.csv`` with a header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.session import literal_table, map_concurrently, union_all
from tallyhouse.sources import schemas
from tallyhouse.sources.deliveries import LOADED, ExtractError, parse_records
from tallyhouse.sources.files import Folder

WAREHOUSE_INPUTS = (*schemas.EXTRACT_SCHEMAS, "product_catalog", "departments")
# Row-count controls detect lines dropped from these extracts, but not from master data.
COUNTED_EXTRACTS = (
    "erp_transactions",
    "epm_plan",
    "crm_opportunities",
    "operational_kpis",
)


class Extracts:
    """Reads the tables of one input folder with their declared schemas: ``extracts[name]``.

    CSV is parsed as strictly as deliveries, and an invalid line fails the job that reads it. With
    ``set_aside``, invalid lines in ``COUNTED_EXTRACTS`` go to :meth:`rejected_lines` instead.
    """

    def __init__(self, spark: SparkSession, folder: str, set_aside: bool = False):
        self.spark = spark
        self.folder = Folder(spark, folder)
        self._set_aside = COUNTED_EXTRACTS if set_aside else ()
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def verify(self, names: tuple[str, ...] = WAREHOUSE_INPUTS) -> None:
        """Validate the inputs, raising one error for all missing tables and schema mismatches."""
        errors = [
            error
            for error in map_concurrently(self.spark, self._problem, names)
            if error
        ]
        if errors:
            raise ExtractError("; ".join(errors))

    def rejected_lines(self) -> DataFrame:
        """Return the rejected CSV lines with their extract name and rejection reason."""
        rejected_dfs = [
            literal_table(
                self.spark, [], "extract_name string, line_text string, reason string"
            )
        ]
        for name in self._set_aside:
            if (path := self._locate(name)).endswith(".csv"):
                invalid_df = self._parse_csv(name, path).filter(
                    F.col("outcome") != LOADED
                )
                rejected_dfs.append(
                    invalid_df.select(F.lit(name), "line_text", "outcome").toDF(
                        *rejected_dfs[0].columns
                    )
                )
        return union_all(rejected_dfs)

    def _locate(self, name: str) -> str:
        for file_name in (f"{name}.parquet", f"{name}.csv"):
            if self.folder.exists(file_name):
                return self.folder.path(file_name)
        raise ExtractError(f"{name} is missing from {self.folder.root}")

    def _open(self, name: str) -> DataFrame:
        path = self._locate(name)
        if path.endswith(".csv"):
            return self._open_csv(name, path)
        return self.spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(path)

    def _open_csv(self, name: str, path: str) -> DataFrame:
        parsed_df = self._parse_csv(name, path)
        is_loaded = F.col("outcome") == LOADED
        if name not in self._set_aside:
            error_message = F.concat_ws(": ", F.lit(name), "outcome", "line_text")
            is_loaded = F.assert_true(is_loaded, error_message).isNull()
        return parsed_df.filter(is_loaded).select("record.*")

    def _parse_csv(self, name: str, path: str) -> DataFrame:
        header = self.spark.read.csv(path, header=True, escape='"').columns
        for schema in (schemas.TABLE_SCHEMAS[name], schemas.EXTRACT_SCHEMAS.get(name)):
            if schema and schema.names == header:
                header_pattern = ",".join(f'"?{column}"?' for column in header)
                lines = self.spark.read.text(path).toDF("line_text")
                lines = lines.filter(
                    ~F.col("line_text").rlike(rf"\A(?:{header_pattern})?\z")
                )
                # A generator stops Spark from repeating the parse in every filter and projection.
                parsed_columns = F.inline(F.array(F.struct("outcome", "record")))
                return parse_records(lines, schema).select("line_text", parsed_columns)
        raise ExtractError(
            f"{name} has the header {header}, not {schemas.TABLE_SCHEMAS[name].names}"
        )

    def _problem(self, name: str) -> str | None:
        try:
            declared_df, path = self[name], self._locate(name)
        except ExtractError as error:
            return str(error)
        if path.endswith(".csv"):
            return None
        actual_dtypes = self.spark.read.parquet(path).dtypes
        missing_fields = [
            " ".join(field)
            for field in declared_df.dtypes
            if field not in actual_dtypes
        ]
        return f"{name} lacks {', '.join(missing_fields)}" if missing_fields else None


class AuditedExtracts(Extracts):
    """Reads the audited company's five extracts by their standard names. Both lookups are shared."""

    # Per extract: the key column that record_id maps to, and the required non-null columns.
    _RECORDS = {
        "crm_customers": ("customer_id", ["customer_name"]),
        "crm_opportunities": ("opportunity_id", ["created_date", "stage"]),
        "operational_kpis": ("record_id", ["period", "record_type"]),
    }

    def _locate(self, name: str) -> str:
        if name in schemas.COMBINED_TABLES:
            if not self.folder.exists("audited_records.parquet"):
                raise ExtractError(
                    f"audited_records.parquet is missing from {self.folder.root}"
                )
            return self.folder.path("audited_records.parquet")
        return super()._locate(
            f"audited_{name}" if name in schemas.EXTRACT_SCHEMAS else name
        )

    def _open(self, name: str) -> DataFrame:
        if name not in schemas.COMBINED_TABLES:
            return super()._open(name)
        key_column, required_columns = self._RECORDS[name]
        reader = self.spark.read.schema(schemas.TABLE_SCHEMAS["audited_records"])
        records = reader.parquet(self._locate(name)).filter(
            F.col("extract_name") == name
        )
        records = records.dropna(subset=required_columns).withColumn(
            key_column, F.col("record_id")
        )
        return records.select(*schemas.TABLE_SCHEMAS[name].names)

    def _problem(self, name: str) -> str | None:
        return super()._problem(
            "audited_records" if name in schemas.COMBINED_TABLES else name
        )
