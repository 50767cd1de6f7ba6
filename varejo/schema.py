"""Column names and the declared layout of the three retail datasets.

Column names follow the source system, which is Portuguese: loja store,
cliente customer, produto product, venda sale, cupom receipt, desconto
discount, nome name, unidade unit, codigo_barras barcode.
"""

from __future__ import annotations

from pyspark.sql import types as T

STORE = "cod_id_loja"
DAY = "num_anomesdia"
CUSTOMER = "cod_id_cliente"
CUSTOMER_TYPE = "des_tipo_cliente"
CUSTOMER_SEX = "des_sexo_cliente"
RECEIPT = "cod_id_venda_unico"
PRODUCT = "cod_id_produto"
GROSS = "val_valor_sem_desc"
DISCOUNT = "val_valor_desconto"
NET = "val_valor_com_desc"
QUANTITY = "val_quantidade_kg"
ARRIVED_AT = "arrived_at"
PRODUCT_NAME = "des_produto"
CUSTOMER_NAME = "nom_nome"
CATEGORY = "cod_id_categoria_produto"
CATEGORY_LIST = "arr_categorias_produto"
UNIT = "des_unidade"
BARCODE = "cod_codigo_barras"
BIRTH_DATE = "dat_data_nascimento"

# The eleven sales columns of a receipt line, in delivery order.
SALES_COLUMNS = [
    STORE, DAY, CUSTOMER, CUSTOMER_TYPE, CUSTOMER_SEX, RECEIPT, PRODUCT,
    GROSS, DISCOUNT, NET, QUANTITY,
]
AMOUNT_COLUMNS = [GROSS, DISCOUNT, NET, QUANTITY]
# The receipt_lines table: the sales columns plus the warehouse arrival time.
LINE_COLUMNS = SALES_COLUMNS + [ARRIVED_AT]
# Enriched sales: sales columns with the repaired key, then the two names.
ENRICHED_COLUMNS = SALES_COLUMNS + [PRODUCT_NAME, CUSTOMER_NAME]
CUSTOMER_COLUMNS = [CUSTOMER, CUSTOMER_TYPE, CUSTOMER_NAME, CUSTOMER_SEX, BIRTH_DATE]
PRODUCT_COLUMNS = [PRODUCT, CATEGORY, CATEGORY_LIST, PRODUCT_NAME, UNIT, BARCODE]

MONEY = T.DecimalType(18, 4)

# Declared type of every delivered column, per dataset. "integer" columns take
# integral numbers, "measure" columns decimal numbers kept to 4 places, and
# "text" columns any text.
DECLARED = {
    "vendas": {
        "COD_ID_LOJA": "integer",
        "NUM_ANOMESDIA": "integer",
        "COD_ID_CLIENTE": "integer",
        "DES_TIPO_CLIENTE": "text",
        "DES_SEXO_CLIENTE": "text",
        "COD_ID_VENDA_UNICO": "text",
        "COD_ID_PRODUTO": "integer",
        "VAL_VALOR_SEM_DESC": "measure",
        "VAL_VALOR_DESCONTO": "measure",
        "VAL_VALOR_COM_DESC": "measure",
        "VAL_QUANTIDADE_KG": "measure",
    },
    "clientes": {
        "COD_ID_CLIENTE": "integer",
        "DES_TIPO_CLIENTE": "text",
        "NOM_NOME": "text",
        "DES_SEXO_CLIENTE": "text",
        "DAT_DATA_NASCIMENTO": "text",
    },
    "produtos": {
        "COD_ID_PRODUTO": "integer",
        "COD_ID_CATEGORIA_PRODUTO": "integer",
        "ARR_CATEGORIAS_PRODUTO": "text",
        "DES_PRODUTO": "text",
        "DES_UNIDADE": "text",
        "COD_CODIGO_BARRAS": "text",
    },
}

# Cell texts that mean "no value" in delivered files (exact case).
NULL_TOKENS = ["", "NA", "N/A", "NULL", "null", "NaN", "None"]


def spark_type(kind: str) -> T.DataType:
    """Spark type of a declared column kind."""
    return {"integer": T.LongType(), "measure": MONEY, "text": T.StringType()}[kind]
