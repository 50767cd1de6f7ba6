"""Clean and enrich sales lines.

Lines whose receipt key is missing or holds no pipe are quarantined: they take
no part in enrichment or any indicator. The remaining lines get the repaired
key, the product description and the customer name. Both masters may repeat an
id; a repeated id multiplies the lines that carry it (one enriched row per
matching master row), and a null id matches a null id. A line without a match
is kept once with a null name.

Two shapes of the result are offered:

* ``enrich_sales`` builds the enriched rows themselves, for sinks and reports
  that need names.
* ``weighted_lines`` adds ``peso``, the number of enriched rows that a row stands
  for. Counts over enriched rows are sums of ``peso``, so indicators that need no
  names join only the lists of repeated master ids instead of shuffling every
  line against the masters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varejo.functions.keys import key_is_wellformed, repaired_key, violation_reason
from varejo.operators.joins import broadcast_limit, duplicate_key_counts, left_join_null_safe, measured_bytes
from varejo.schema import (AMOUNT_COLUMNS, ARRIVED_AT, CUSTOMER, CUSTOMER_NAME, ENRICHED_COLUMNS, LINE_COLUMNS,
                           PRODUCT, PRODUCT_NAME, RECEIPT, SALES_COLUMNS, STORE)

WEIGHT = "peso"


def key_violations(lines: DataFrame) -> DataFrame:
    """Lines whose receipt key is null or has no pipe, unchanged, with ``motivo``."""
    return (lines.where(~key_is_wellformed(F.col(RECEIPT)))
            .select(*LINE_COLUMNS, violation_reason(F.col(RECEIPT)).alias("motivo")))


def assert_no_key_violations(lines: DataFrame) -> None:
    """Stop the job when any line has a malformed key (before any output)."""
    bad = lines.where(~key_is_wellformed(F.col(RECEIPT))).limit(1).count()
    if bad:
        raise ValueError("receipt_lines holds lines whose receipt key is null or "
                         "has no '|'; quarantine them or fix the delivery")


def repaired_lines(lines: DataFrame, keep_arrival: bool = False) -> DataFrame:
    """Lines with a well-formed key, the key repaired; quarantined lines dropped."""
    cols = LINE_COLUMNS if keep_arrival else SALES_COLUMNS
    fixed = repaired_key(F.col(STORE), F.col(RECEIPT))
    # The null test is pushed down to the Parquet scan; the pipe test is not.
    return (lines.where(F.col(RECEIPT).isNotNull() & key_is_wellformed(F.col(RECEIPT)))
            .select(*[fixed.alias(RECEIPT) if c == RECEIPT else F.col(c) for c in cols]))


def enrich_sales(lines: DataFrame, products: DataFrame, shoppers: DataFrame,
                 broadcast_limit: int | None = None, keep_arrival: bool = False) -> DataFrame:
    """The enriched sales table: 11 sales columns (key repaired), des_produto,
    nom_nome (and arrived_at when ``keep_arrival``). Quarantined lines take no
    part."""
    fact = repaired_lines(lines, keep_arrival)
    with_product = left_join_null_safe(
        fact, products.select(PRODUCT, PRODUCT_NAME), PRODUCT, broadcast_limit)
    with_customer = left_join_null_safe(
        with_product, shoppers.select(CUSTOMER, CUSTOMER_NAME), CUSTOMER, broadcast_limit)
    return with_customer.select(*ENRICHED_COLUMNS, *([ARRIVED_AT] if keep_arrival else []))


def weighted_lines(lines: DataFrame, products: DataFrame, shoppers: DataFrame,
                   columns: Sequence[str] = SALES_COLUMNS) -> DataFrame:
    """``columns`` of the repaired lines plus ``peso``, the enriched rows that each
    row stands for; amounts are summed over those rows.

    A short list of repeated master ids is broadcast to the lines. Where a list is
    too long for that, the lines are first added up by ``columns`` and that id, and
    only these groups are shuffled to the list: a hot id then has one row per group.
    """
    amounts = [c for c in columns if c in AMOUNT_COLUMNS]
    short, long = {}, {}
    for master, key in ((products, PRODUCT), (shoppers, CUSTOMER)):
        repeated = duplicate_key_counts(master, key, f"__{key}_n").withColumnRenamed(key, f"__{key}")
        if measured_bytes(repeated) <= broadcast_limit(repeated):
            short[key] = F.broadcast(repeated)
        else:
            long[key] = repeated
    rows = _times_matches(repaired_lines(lines).withColumn(WEIGHT, F.lit(1).cast("long")), short, amounts)
    if long:
        groups = dict.fromkeys([*(c for c in columns if c not in amounts), *long])
        rows = rows.groupBy(*groups).agg(*[F.sum(c).alias(c) for c in (WEIGHT, *amounts)])
        rows = _times_matches(rows, long, amounts)
    return rows.select(*columns, WEIGHT)


def _times_matches(rows: DataFrame, repeated: dict[str, DataFrame], amounts: list[str]) -> DataFrame:
    """``rows`` with weight and amounts multiplied by the master rows of their ids."""
    matches = F.lit(1).cast("long")
    for key, counts in repeated.items():
        rows = rows.join(counts, rows[key].eqNullSafe(counts[f"__{key}"]), "left")
        matches = matches * F.coalesce(F.col(f"__{key}_n"), F.lit(1))
    return rows.withColumns({WEIGHT: F.col(WEIGHT) * matches,
                             **{c: F.col(c) * matches.cast("decimal(9,0)") for c in amounts}})


def _unresolved(lines: DataFrame, dim: DataFrame, key: str, name: str) -> DataFrame:
    ids = repaired_lines(lines).select(key).distinct()
    matched = left_join_null_safe(ids, dim.select(key, name), key)
    return matched.where(F.col(name).isNull()).select(key).distinct()


def unresolved_customers(lines: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Distinct customer ids of enriched lines whose name is null: ids missing
    from the master, ids whose master row has a null name, and the null id.
    Works on the distinct ids of the lines, so no line is shuffled."""
    return _unresolved(lines, shoppers, CUSTOMER, CUSTOMER_NAME)


def unresolved_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct product ids of enriched lines whose description is null."""
    return _unresolved(lines, products, PRODUCT, PRODUCT_NAME)


def customer_snapshot(lines: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Distinct (cod_id_cliente, nom_nome) pairs among enriched lines. Nulls are
    values; an id with two names gives two pairs; customers who never bought
    are absent."""
    ids = repaired_lines(lines).select(CUSTOMER).distinct()
    return (left_join_null_safe(ids, shoppers.select(CUSTOMER, CUSTOMER_NAME), CUSTOMER)
            .select(CUSTOMER, CUSTOMER_NAME).distinct())


def clean_and_enrich(lines: DataFrame, products: DataFrame, shoppers: DataFrame,
                     quarantine: bool = True) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The enriched sales table and the two lists of unresolved ids
    (clientes_nao_encontrados, produtos_nao_encontrados). Without
    ``quarantine`` a malformed key stops the job here, before any output."""
    if not quarantine:
        assert_no_key_violations(lines)
    enriched = enrich_sales(lines, products, shoppers)
    lists = {
        "clientes_nao_encontrados": unresolved_customers(lines, shoppers)
        .withColumnRenamed(CUSTOMER, "clientes_nao_encontrados"),
        "produtos_nao_encontrados": unresolved_products(lines, products)
        .withColumnRenamed(PRODUCT, "produtos_nao_encontrados"),
    }
    return enriched, lists


# Enriched lines in DuckDB SQL over receipt_lines, products and shoppers; the
# other reference queries build on this CTE.
ENRICHED_LINES_SQL = """
WITH kept AS (
  SELECT * FROM receipt_lines
  WHERE cod_id_venda_unico IS NOT NULL AND strpos(cod_id_venda_unico, '|') > 0
), enriched AS (
  SELECT k.cod_id_loja, k.num_anomesdia, k.cod_id_cliente, k.des_tipo_cliente,
         k.des_sexo_cliente,
         CASE WHEN k.cod_id_loja IS NULL THEN k.cod_id_venda_unico
              ELSE CAST(k.cod_id_loja AS VARCHAR)
                   || substr(k.cod_id_venda_unico, strpos(k.cod_id_venda_unico, '|'))
         END AS cod_id_venda_unico,
         k.cod_id_produto, k.val_valor_sem_desc, k.val_valor_desconto,
         k.val_valor_com_desc, k.val_quantidade_kg, p.des_produto, c.nom_nome
  FROM kept k
  LEFT JOIN products p ON k.cod_id_produto IS NOT DISTINCT FROM p.cod_id_produto
  LEFT JOIN shoppers c ON k.cod_id_cliente IS NOT DISTINCT FROM c.cod_id_cliente
)
"""

# Well-keyed lines with the repaired key (all twelve columns), in DuckDB SQL.
REPAIRED_LINES_SQL = """
WITH repaired AS (
  SELECT * REPLACE (
    CASE WHEN cod_id_loja IS NULL THEN cod_id_venda_unico
         ELSE CAST(cod_id_loja AS VARCHAR)
              || substr(cod_id_venda_unico, strpos(cod_id_venda_unico, '|'))
    END AS cod_id_venda_unico)
  FROM receipt_lines
  WHERE cod_id_venda_unico IS NOT NULL AND strpos(cod_id_venda_unico, '|') > 0
)
"""

ENRICH_SALES_SQL = ENRICHED_LINES_SQL + "SELECT * FROM enriched"

UNRESOLVED_CUSTOMERS_SQL = ENRICHED_LINES_SQL + """
SELECT DISTINCT cod_id_cliente FROM enriched WHERE nom_nome IS NULL
"""

UNRESOLVED_PRODUCTS_SQL = ENRICHED_LINES_SQL + """
SELECT DISTINCT cod_id_produto FROM enriched WHERE des_produto IS NULL
"""

CUSTOMER_SNAPSHOT_SQL = ENRICHED_LINES_SQL + """
SELECT DISTINCT cod_id_cliente, nom_nome FROM enriched
"""

RECEIPT_KEY_VIOLATIONS_SQL = """
SELECT *, CASE WHEN cod_id_venda_unico IS NULL THEN 'null' ELSE 'sem_separador' END AS motivo
FROM receipt_lines
WHERE cod_id_venda_unico IS NULL OR strpos(cod_id_venda_unico, '|') = 0
"""

RECEIPT_KEY_REPAIR_SQL = """
WITH r AS (
  SELECT cod_id_loja, cod_id_venda_unico,
         CASE WHEN cod_id_venda_unico IS NULL OR strpos(cod_id_venda_unico, '|') = 0 THEN NULL
              WHEN cod_id_loja IS NULL THEN cod_id_venda_unico
              ELSE CAST(cod_id_loja AS VARCHAR)
                   || substr(cod_id_venda_unico, strpos(cod_id_venda_unico, '|'))
         END AS repaired
  FROM receipt_lines
)
SELECT cod_id_loja, cod_id_venda_unico, repaired,
       CASE WHEN repaired IS NULL THEN NULL ELSE repaired <> cod_id_venda_unico END AS corrigido
FROM r
"""


def key_repair_report(lines: DataFrame) -> DataFrame:
    """Every line's store, original key, repaired key and whether repair changed it."""
    fixed = repaired_key(F.col(STORE), F.col(RECEIPT))
    return (lines.select(STORE, RECEIPT, fixed.alias("repaired"))
            .withColumn("corrigido", F.when(F.col("repaired").isNotNull(),
                                            F.col("repaired") != F.col(RECEIPT))))
