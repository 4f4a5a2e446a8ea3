"""The regulator's company registry: active issuers, trading names, duplicate tax ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.operators.pages import latest_per_key, page_trading_name

# Registry status and category of companies allowed to trade shares.
ACTIVE_STATUS = "ATIVO"
SHARE_CATEGORY = "Categoria A"

SHORT_COLUMNS = ["CNPJ_CIA", "DENOM_SOCIAL", "DENOM_COMERC", "CD_CVM", "SETOR_ATIV", "PAIS", "SIT", "CATEG_REG"]


def active_issuers(registry: DataFrame, short: bool = True) -> DataFrame:
    """Rows of active companies in the share-trading category; exact text, repeated rows kept."""
    kept = registry.filter((F.col("SIT") == F.lit(ACTIVE_STATUS)) & (F.col("CATEG_REG") == F.lit(SHARE_CATEGORY)))
    return kept.select(*SHORT_COLUMNS) if short else kept


def issuers_from_list(registry: DataFrame, names: DataFrame, col: str = "DENOM_COMERC") -> DataFrame:
    """Active issuers whose ``col`` equals one of the names (single-column DataFrame)."""
    wanted = names.select(F.col(names.columns[0]).alias("_name")).filter(F.col("_name").isNotNull()).distinct()
    issuers = active_issuers(registry)
    return issuers.join(wanted, issuers[col] == wanted["_name"], "left_semi")


def sheet_company_names(sector_sheets: DataFrame) -> DataFrame:
    return sector_sheets.select("Companies").filter(F.col("Companies").isNotNull()).distinct()


def latest_trading_names(issuer_pages: DataFrame) -> DataFrame:
    """Trading name from each company's most recent stored issuer page (a failed fetch gives null)."""
    named = page_trading_name(issuer_pages).filter(F.col("CD_CVM").isNotNull())
    return latest_per_key(named, ["CD_CVM"], "fetched_at", ["url", "trading_name"]).select(
        "CD_CVM", "trading_name")


def registry_trading_names(registry: DataFrame, issuer_pages: DataFrame) -> DataFrame:
    """Active issuer rows with the exchange's trading name attached."""
    return active_issuers(registry).join(latest_trading_names(issuer_pages), "CD_CVM", "left").select(
        *SHORT_COLUMNS, "trading_name")


def shared_trading_names(linked_registry: DataFrame) -> DataFrame:
    """Trading names held by two or more active issuer codes."""
    return (linked_registry.filter(F.col("trading_name").isNotNull())
            .groupBy("trading_name")
            .agg(F.array_sort(F.collect_set("CD_CVM")).alias("codes"))
            .filter(F.size("codes") >= 2)
            .select("trading_name", F.size("codes").cast("bigint").alias("n_codes"), "codes"))


def registry_multi_code_cnpj(registry: DataFrame) -> DataFrame:
    """Tax ids registered under several company codes, or with rows repeated exactly."""
    copies = registry.groupBy(*registry.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (copies.groupBy("CNPJ_CIA")
            .agg(F.array_sort(F.collect_set("CD_CVM")).alias("codes"),
                 F.sum("_n").cast("bigint").alias("rows"),
                 F.sum(F.col("_n") - 1).cast("bigint").alias("repeated"),
                 F.count_distinct(F.when(F.col("SIT") == F.lit(ACTIVE_STATUS), F.col("CD_CVM"))).alias("active_codes"))
            .filter((F.size("codes") >= 2) | (F.col("repeated") >= 1)))
