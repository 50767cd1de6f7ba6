"""Data-quality checks on the sales lines and the two masters.

Each check returns the offending groups with counts, so a data team can see
what to fix at the source; none of them drops or changes sales lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varejo.functions.dates import SALE_DATE_SQL, sale_date
from varejo.functions.keys import key_is_wellformed, repaired_key
from varejo.operators.enrich import ENRICHED_LINES_SQL, REPAIRED_LINES_SQL, repaired_lines
from varejo.operators.joins import bounded_broadcast, duplicate_key_counts
from varejo.schema import (BARCODE, CATEGORY_LIST, CUSTOMER, CUSTOMER_NAME, CUSTOMER_SEX,
                           CUSTOMER_TYPE, DAY, DISCOUNT, GROSS, LINE_COLUMNS, NET, PRODUCT,
                           PRODUCT_NAME, QUANTITY, RECEIPT, STORE)
from varejo.session import ensure_checkpoint_dir

AMOUNT_TOLERANCE = "0.01"


def invalid_sale_dates(lines: DataFrame) -> DataFrame:
    """Lines per stored date value that is missing or not a real yyyyMMdd date."""
    return (lines.where(sale_date(F.col(DAY)).isNull())
            .groupBy(DAY).agg(F.count(F.lit(1)).alias("linhas")))


def store_key_repair_rate(lines: DataFrame) -> DataFrame:
    """Per store and month of sale: well-keyed lines, lines whose receipt key
    carried a wrong or padded store prefix (repair changed it) and their share.
    Points at the tills that mis-key receipts."""
    changed = repaired_key(F.col(STORE), F.col(RECEIPT)) != F.col(RECEIPT)
    dated = sale_date(F.col(DAY))
    return (lines.where(key_is_wellformed(F.col(RECEIPT)) & dated.isNotNull())
            .groupBy(STORE, F.year(dated).alias("ano"), F.month(dated).alias("mes"))
            .agg(F.count(F.lit(1)).alias("linhas"),
                 F.count(F.when(changed, 1)).alias("corrigidas"))
            .withColumn("taxa", (F.col("corrigidas") / F.col("linhas")).cast("double")))


def return_lines_report(lines: DataFrame) -> DataFrame:
    """Return lines (negative quantity, gross or net amount) per store and
    month of sale: lines, receipts holding them and the amount returned."""
    is_return = ((F.col(QUANTITY) < 0) | (F.col(GROSS) < 0) | (F.col(NET) < 0))
    dated = sale_date(F.col(DAY))
    kept = repaired_lines(lines).withColumn("data", dated).where(F.col("data").isNotNull() & is_return)
    per_receipt = (kept.groupBy(STORE, F.year("data").alias("ano"), F.month("data").alias("mes"), RECEIPT)
                   .agg(F.count(F.lit(1)).alias("n"), F.sum(NET).alias("v")))
    return (per_receipt.groupBy(STORE, "ano", "mes")
            .agg(F.sum("n").alias("linhas"), F.count(F.lit(1)).alias("cupons"),
                 F.sum("v").cast("decimal(28,4)").alias("valor_devolvido")))


def amount_rule(gross, discount, net) -> F.Column:
    """The first amount rule a line breaks, or null: 'valor_nulo' (gross or net
    missing), 'desconto_maior' (|discount| > |gross|), 'diferenca' (gross minus
    discount differs from net by more than 0.01), 'negativo' (gross < 0)."""
    diff = F.abs(gross - F.coalesce(discount, F.lit(0)) - net)
    return (F.when(gross.isNull() | net.isNull(), F.lit("valor_nulo"))
            .when(F.abs(discount) > F.abs(gross), F.lit("desconto_maior"))
            .when(diff > F.lit(AMOUNT_TOLERANCE).cast("decimal(4,2)"), F.lit("diferenca"))
            .when(gross < 0, F.lit("negativo")))


def amount_consistency_check(lines: DataFrame) -> DataFrame:
    """Failing lines per (rule, store, stored date)."""
    rule = amount_rule(F.col(GROSS), F.col(DISCOUNT), F.col(NET))
    return (lines.select(rule.alias("regra"), STORE, DAY).where(F.col("regra").isNotNull())
            .groupBy("regra", STORE, DAY).agg(F.count(F.lit(1)).alias("linhas")))


def duplicate_sale_lines(lines: DataFrame) -> DataFrame:
    """Lines that occur more than once with all twelve columns equal (nulls
    equal), with the number of copies. Only lines whose hash is repeated, which
    those of all copies are, are compared by their columns."""
    ensure_checkpoint_dir(lines.sparkSession)
    mark = F.xxhash64(*LINE_COLUMNS)
    repeated = (lines.groupBy(mark.alias("__mark")).agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") > 1).select("__mark").checkpoint())
    return (lines.withColumn("__mark", mark).join(bounded_broadcast(repeated), "__mark", "left_semi")
            .groupBy(*LINE_COLUMNS).agg(F.count(F.lit(1)).alias("copias"))
            .where(F.col("copias") > 1))


def _line_counts(lines: DataFrame, key: str, dups: DataFrame) -> DataFrame:
    """Sales lines carrying each repeated id (null-safe)."""
    keys = bounded_broadcast(dups.select(F.col(key).alias("__k")))
    sold = lines.groupBy(key).agg(F.count(F.lit(1)).alias("linhas_venda"))
    return sold.join(keys, sold[key].eqNullSafe(keys["__k"]), "left_semi")


def dimension_key_duplicates(lines: DataFrame, shoppers: DataFrame, products: DataFrame) -> DataFrame:
    """Ids on more than one master row, with master rows, distinct non-null
    names and the sales lines carrying the id."""
    out = []
    for table, dim, key, name in (("shoppers", shoppers, CUSTOMER, CUSTOMER_NAME),
                                  ("products", products, PRODUCT, PRODUCT_NAME)):
        dups = (dim.groupBy(key)
                .agg(F.count(F.lit(1)).alias("linhas_cadastro"),
                     F.count_distinct(name).alias("nomes"))
                .where(F.col("linhas_cadastro") > 1))
        sold = _line_counts(lines, key, dups)
        joined = dups.join(sold, dups[key].eqNullSafe(sold[key]), "left").drop(sold[key])
        out.append(joined.select(F.lit(table).alias("tabela"), F.col(key).alias("id"),
                                 "linhas_cadastro", "nomes",
                                 F.coalesce("linhas_venda", F.lit(0)).alias("linhas_venda")))
    return out[0].unionByName(out[1])


def enrichment_fanout(lines: DataFrame, shoppers: DataFrame, products: DataFrame) -> DataFrame:
    """Per repeated master id that sales carry: its (well-keyed) sales lines and
    the enriched lines they become (lines times master rows)."""
    kept = repaired_lines(lines)
    out = []
    for kind, dim, key in (("produto", products, PRODUCT), ("cliente", shoppers, CUSTOMER)):
        dups = duplicate_key_counts(dim, key, "rows")
        sold = _line_counts(kept, key, dups)
        joined = sold.join(dups, sold[key].eqNullSafe(dups[key]))
        out.append(joined.select(F.lit(kind).alias("tipo"), sold[key].alias("id"), "linhas_venda",
                                 (F.col("linhas_venda") * F.col("rows")).alias("linhas_enriquecidas")))
    return out[0].unionByName(out[1])


def sale_master_mismatch(lines: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Per customer: (line, master row) pairs whose customer type or sex differ
    after trimming and upper-casing (null equals only null).

    Lines are first counted per (customer, type, sex), so only those counts
    meet the customer master.
    """
    def norm(c: str) -> F.Column:
        return F.upper(F.trim(F.col(c)))

    sales = (lines.where(F.col(CUSTOMER).isNotNull())
             .groupBy(CUSTOMER, norm(CUSTOMER_TYPE).alias("t"), norm(CUSTOMER_SEX).alias("s"))
             .agg(F.count(F.lit(1)).alias("n")))
    master = shoppers.select(F.col(CUSTOMER).alias("__c"), norm(CUSTOMER_TYPE).alias("mt"),
                             norm(CUSTOMER_SEX).alias("ms"))
    pairs = sales.join(master, sales[CUSTOMER] == master["__c"])
    return (pairs.groupBy(CUSTOMER)
            .agg(F.sum(F.when(~F.col("t").eqNullSafe(F.col("mt")), F.col("n")).otherwise(0))
                 .alias("linhas_tipo"),
                 F.sum(F.when(~F.col("s").eqNullSafe(F.col("ms")), F.col("n")).otherwise(0))
                 .alias("linhas_sexo"))
            .where((F.col("linhas_tipo") > 0) | (F.col("linhas_sexo") > 0)))


def barcode_conflicts(products: DataFrame) -> DataFrame:
    """Barcodes (exact text after trimming) carried by two or more product ids."""
    bc = F.trim(F.col(BARCODE))
    return (products.where(bc.isNotNull() & (bc != ""))
            .groupBy(bc.alias(BARCODE))
            .agg(F.count_distinct(PRODUCT).alias("produtos"),
                 F.array_sort(F.collect_set(PRODUCT)).alias("ids"))
            .where(F.col("produtos") >= 2))


def product_category_list(products: DataFrame) -> DataFrame:
    """One row per product row and listed category: the category list text,
    with an optional surrounding [...], split on ',' or '|', items trimmed and
    unquoted. Null, empty or '[]' lists give no rows."""
    text = F.trim(F.col(CATEGORY_LIST))
    inner = F.trim(F.when(text.startswith("[") & text.endswith("]"),
                          F.expr(f"substr(trim({CATEGORY_LIST}), 2, length(trim({CATEGORY_LIST})) - 2)"))
                   .otherwise(text))
    items = F.when(inner != "", F.split(inner, r"[,|]"))
    exploded = products.select(PRODUCT, F.posexplode(items).alias("pos", "item"))
    return exploded.select(PRODUCT, (F.col("pos") + 1).cast("int").alias("posicao"),
                           F.regexp_replace(F.trim("item"), '^"(.*)"$', "$1").alias("categoria"))


# Reference SQL (DuckDB over receipt_lines, shoppers, products).
INVALID_SALE_DATES_SQL = """
SELECT num_anomesdia, count(*) AS linhas FROM receipt_lines
WHERE (""" + SALE_DATE_SQL.format(c="num_anomesdia") + """) IS NULL GROUP BY num_anomesdia
"""

AMOUNT_CONSISTENCY_CHECK_SQL = """
WITH r AS (
  SELECT CASE
    WHEN val_valor_sem_desc IS NULL OR val_valor_com_desc IS NULL THEN 'valor_nulo'
    WHEN abs(val_valor_desconto) > abs(val_valor_sem_desc) THEN 'desconto_maior'
    WHEN abs(val_valor_sem_desc - coalesce(val_valor_desconto, 0) - val_valor_com_desc) > 0.01
      THEN 'diferenca'
    WHEN val_valor_sem_desc < 0 THEN 'negativo'
  END AS regra, cod_id_loja, num_anomesdia
  FROM receipt_lines
)
SELECT regra, cod_id_loja, num_anomesdia, count(*) AS linhas FROM r
WHERE regra IS NOT NULL GROUP BY ALL
"""

DUPLICATE_SALE_LINES_SQL = """
SELECT *, count(*) AS copias FROM receipt_lines GROUP BY ALL HAVING count(*) > 1
"""

DIMENSION_KEY_DUPLICATES_SQL = """
WITH s AS (SELECT cod_id_cliente AS id, count(*) AS linhas_cadastro,
                  count(DISTINCT nom_nome) AS nomes
           FROM shoppers GROUP BY 1 HAVING count(*) > 1),
p AS (SELECT cod_id_produto AS id, count(*) AS linhas_cadastro,
             count(DISTINCT des_produto) AS nomes
      FROM products GROUP BY 1 HAVING count(*) > 1)
SELECT 'shoppers' AS tabela, s.id, s.linhas_cadastro, s.nomes,
       (SELECT count(*) FROM receipt_lines r WHERE r.cod_id_cliente IS NOT DISTINCT FROM s.id)
         AS linhas_venda
FROM s
UNION ALL
SELECT 'products', p.id, p.linhas_cadastro, p.nomes,
       (SELECT count(*) FROM receipt_lines r WHERE r.cod_id_produto IS NOT DISTINCT FROM p.id)
FROM p
"""

ENRICHMENT_FANOUT_SQL = ENRICHED_LINES_SQL + """
, pm AS (SELECT cod_id_produto AS id, count(*) AS n FROM products GROUP BY 1 HAVING count(*) > 1),
cm AS (SELECT cod_id_cliente AS id, count(*) AS n FROM shoppers GROUP BY 1 HAVING count(*) > 1)
SELECT 'produto' AS tipo, pm.id, count(*) AS linhas_venda, count(*) * any_value(pm.n)
         AS linhas_enriquecidas
FROM kept k JOIN pm ON k.cod_id_produto IS NOT DISTINCT FROM pm.id GROUP BY pm.id
UNION ALL
SELECT 'cliente', cm.id, count(*), count(*) * any_value(cm.n)
FROM kept k JOIN cm ON k.cod_id_cliente IS NOT DISTINCT FROM cm.id GROUP BY cm.id
"""

SALE_MASTER_MISMATCH_SQL = """
SELECT r.cod_id_cliente,
       count(*) FILTER (WHERE upper(trim(r.des_tipo_cliente))
                        IS DISTINCT FROM upper(trim(s.des_tipo_cliente))) AS linhas_tipo,
       count(*) FILTER (WHERE upper(trim(r.des_sexo_cliente))
                        IS DISTINCT FROM upper(trim(s.des_sexo_cliente))) AS linhas_sexo
FROM receipt_lines r JOIN shoppers s ON r.cod_id_cliente = s.cod_id_cliente
GROUP BY r.cod_id_cliente HAVING linhas_tipo > 0 OR linhas_sexo > 0
"""

BARCODE_CONFLICTS_SQL = """
SELECT trim(cod_codigo_barras) AS cod_codigo_barras, count(DISTINCT cod_id_produto) AS produtos,
       list_sort(list(DISTINCT cod_id_produto) FILTER (WHERE cod_id_produto IS NOT NULL)) AS ids
FROM products WHERE trim(cod_codigo_barras) <> '' GROUP BY 1
HAVING count(DISTINCT cod_id_produto) >= 2
"""

PRODUCT_CATEGORY_LIST_SQL = """
WITH t AS (SELECT cod_id_produto, trim(arr_categorias_produto) AS s FROM products),
i AS (SELECT cod_id_produto,
             trim(CASE WHEN starts_with(s, '[') AND ends_with(s, ']') THEN s[2:-2] ELSE s END)
               AS inner_text
      FROM t),
e AS (SELECT cod_id_produto, unnest(regexp_split_to_array(inner_text, '[,|]')) AS item,
             unnest(range(1, len(regexp_split_to_array(inner_text, '[,|]')) + 1)) AS posicao
      FROM i WHERE inner_text <> '')
SELECT cod_id_produto, CAST(posicao AS INTEGER) AS posicao,
       regexp_replace(trim(item), '^"(.*)"$', '\\1') AS categoria
FROM e
"""

STORE_KEY_REPAIR_RATE_SQL = """
WITH x AS (
  SELECT cod_id_loja, """ + SALE_DATE_SQL.format(c="num_anomesdia") + """ AS d,
         cod_id_loja IS NOT NULL AND CAST(cod_id_loja AS VARCHAR)
           || substr(cod_id_venda_unico, strpos(cod_id_venda_unico, '|')) <> cod_id_venda_unico AS changed
  FROM receipt_lines
  WHERE cod_id_venda_unico IS NOT NULL AND strpos(cod_id_venda_unico, '|') > 0
)
SELECT cod_id_loja, CAST(year(d) AS INTEGER) AS ano, CAST(month(d) AS INTEGER) AS mes,
       count(*) AS linhas, count(*) FILTER (WHERE changed) AS corrigidas,
       CAST(count(*) FILTER (WHERE changed) AS DOUBLE) / count(*) AS taxa
FROM x WHERE d IS NOT NULL GROUP BY ALL
"""

RETURN_LINES_REPORT_SQL = REPAIRED_LINES_SQL + """
, x AS (SELECT *, """ + SALE_DATE_SQL.format(c="num_anomesdia") + """ AS d FROM repaired
        WHERE val_quantidade_kg < 0 OR val_valor_sem_desc < 0 OR val_valor_com_desc < 0)
SELECT cod_id_loja, CAST(year(d) AS INTEGER) AS ano, CAST(month(d) AS INTEGER) AS mes,
       count(*) AS linhas, count(DISTINCT cod_id_venda_unico) AS cupons,
       CAST(sum(val_valor_com_desc) AS DECIMAL(28,4)) AS valor_devolvido
FROM x WHERE d IS NOT NULL GROUP BY ALL
"""


# Data-quality rules of the customer master: (rule name, SQL condition).
# Conditions are plain SQL so that DuckDB can state the same report; {match}
# stands for the regular-expression test and {marks} for the pattern of
# Unicode combining marks, which the two SQL dialects spell differently.
CUSTOMER_MASTER_RULES = [
    ("id_nulo", "cod_id_cliente IS NULL"),
    ("nome_nulo", "nom_nome IS NULL"),
    ("nome_vazio", "trim(nom_nome) = ''"),
    ("nome_texto_null", "upper(trim(nom_nome)) = 'NULL'"),
    ("nome_espacos_extras", "nom_nome <> trim(nom_nome)"),
    ("nome_maiusculas", "nom_nome = upper(nom_nome) AND nom_nome <> lower(nom_nome)"),
    ("nome_acento_decomposto", "{match}(nom_nome, '{marks}')"),
    ("nascimento_nulo", "dat_data_nascimento IS NULL"),
    ("nascimento_vazio", "trim(dat_data_nascimento) = ''"),
    ("nascimento_1900_01_01", "dat_data_nascimento = '1900-01-01'"),
    ("nascimento_dd_mm_aaaa", "{match}(dat_data_nascimento, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}$')"),
    ("tipo_fora_do_padrao", "des_tipo_cliente IS NULL OR des_tipo_cliente NOT IN ('PF', 'PJ')"),
    ("sexo_fora_do_padrao", "des_sexo_cliente IS NOT NULL AND des_sexo_cliente NOT IN ('F', 'M', 'N')"),
]

# Data-quality rules of the product master: (rule name, SQL condition).
PRODUCT_MASTER_RULES = [
    ("id_nulo", "cod_id_produto IS NULL"),
    ("descricao_nula", "des_produto IS NULL"),
    ("descricao_espacos_extras", "des_produto <> trim(des_produto)"),
    ("descricao_longa", "length(des_produto) > 120"),
    ("unidade_fora_do_padrao", "des_unidade IS NULL OR des_unidade NOT IN ('KG', 'UN')"),
    ("codigo_barras_ausente", "cod_codigo_barras IS NULL OR trim(cod_codigo_barras) = ''"),
    ("codigo_barras_formato",
     "trim(cod_codigo_barras) <> '' AND NOT {match}(trim(cod_codigo_barras), '^([0-9]{{8}}|[0-9]{{13}})$')"),
    ("categoria_nula", "cod_id_categoria_produto IS NULL"),
    ("lista_categorias_vazia", "arr_categorias_produto IS NULL OR trim(arr_categorias_produto) IN ('', '[]')"),
]


SPARK_REGEX = {"match": "regexp_like", "marks": "\\\\p{M}"}
DUCKDB_REGEX = {"match": "regexp_matches", "marks": "\\p{M}"}


def _rule_report(df: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """(regra, linhas): rows meeting each rule, every rule listed, in one pass."""
    counts = df.agg(*[F.count(F.when(F.expr(cond.format(**SPARK_REGEX)), 1)).alias(name)
                      for name, cond in rules])
    pairs = ", ".join(f"'{name}', `{name}`" for name, _ in rules)
    return counts.select(F.expr(f"stack({len(rules)}, {pairs}) AS (regra, linhas)"))


def customer_master_quality(shoppers: DataFrame) -> DataFrame:
    """Rows of the customer master breaking each quality rule (names that are
    null, empty, the text NULL, padded, all capitals or in decomposed Unicode;
    birth dates missing, placeholder or dd/MM/yyyy; non-standard type or sex)."""
    return _rule_report(shoppers, CUSTOMER_MASTER_RULES)


def product_master_quality(products: DataFrame) -> DataFrame:
    """Rows of the product master breaking each quality rule (descriptions,
    units, barcode shape, category fields)."""
    return _rule_report(products, PRODUCT_MASTER_RULES)


def _rules_sql(table: str, rules: list[tuple[str, str]]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS regra, count(*) FILTER (WHERE {cond.format(**DUCKDB_REGEX)}) AS linhas "
        f"FROM {table}"
        for name, cond in rules)


CUSTOMER_MASTER_QUALITY_SQL = _rules_sql("shoppers", CUSTOMER_MASTER_RULES)
PRODUCT_MASTER_QUALITY_SQL = _rules_sql("products", PRODUCT_MASTER_RULES)
