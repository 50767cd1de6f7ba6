"""A brute-force, single-process reading of delivered feed members.

Used only by the tests as an independent statement of what the distributed
feed parser must return: plain Python csv/json parsing and Decimal typing.
"""

from __future__ import annotations

import csv
import io
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

NULL_TOKENS = {"", "NA", "N/A", "NULL", "null", "NaN", "None"}
NUMBER = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")

DECLARED = {
    "vendas": {"COD_ID_LOJA": "integer", "NUM_ANOMESDIA": "integer", "COD_ID_CLIENTE": "integer",
               "DES_TIPO_CLIENTE": "text", "DES_SEXO_CLIENTE": "text", "COD_ID_VENDA_UNICO": "text",
               "COD_ID_PRODUTO": "integer", "VAL_VALOR_SEM_DESC": "measure",
               "VAL_VALOR_DESCONTO": "measure", "VAL_VALOR_COM_DESC": "measure",
               "VAL_QUANTIDADE_KG": "measure"},
    "clientes": {"COD_ID_CLIENTE": "integer", "DES_TIPO_CLIENTE": "text", "NOM_NOME": "text",
                 "DES_SEXO_CLIENTE": "text", "DAT_DATA_NASCIMENTO": "text"},
    "produtos": {"COD_ID_PRODUTO": "integer", "COD_ID_CATEGORIA_PRODUTO": "integer",
                 "ARR_CATEGORIAS_PRODUTO": "text", "DES_PRODUTO": "text", "DES_UNIDADE": "text",
                 "COD_CODIGO_BARRAS": "text"},
}


def norm_name(raw: str) -> str:
    s = raw.lstrip("\ufeff").strip()
    if len(s) >= 2 and s.startswith('"') and s.endswith('"'):
        s = s[1:-1]
    return s.strip().upper()


def _number(text: str):
    if text is None or not NUMBER.match(text):
        return None
    try:
        return Decimal(text.strip())
    except InvalidOperation:
        return None


def to_integer(text):
    if text is None or text in NULL_TOKENS:
        return None
    d = _number(text)
    if d is None or d != d.to_integral_value():
        return None
    v = int(d)
    return v if -2**63 <= v < 2**63 else None


def to_measure(text):
    if text is None or text in NULL_TOKENS:
        return None
    d = _number(text)
    if d is None:
        return None
    q = d.quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    return q if abs(q) < Decimal(10) ** 14 else None


def to_text(text):
    return None if text is None or text in NULL_TOKENS else text


def _json_text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v)


def records(member: str, body: str):
    """(names, values) per record of one member."""
    if member.lower().endswith(".json"):
        obj = json.loads(body.lstrip("\ufeff"), parse_int=str, parse_float=str, parse_constant=str)
        if isinstance(obj, list):
            for rec in obj:
                yield list(rec.keys()), [_json_text(v) for v in rec.values()]
        else:
            names = list(obj.keys())
            idx = sorted({int(k) for col in obj.values() for k in col.keys()})
            for i in idx:
                yield names, [_json_text(obj[n].get(str(i))) for n in names]
        return
    header = None
    for row in csv.reader(io.StringIO(body, newline=""), delimiter=";", quotechar='"'):
        if not row:
            continue
        if header is None:
            header = row
            continue
        w = min(len(header), len(row))
        yield header[:w], row[:w]


def ingest(feed_rows, dataset: str):
    """Typed rows (archive, member, declared columns...) of distinct members."""
    out = []
    conv = {"integer": to_integer, "measure": to_measure, "text": to_text}
    for archive, member, ds, body, arrived in sorted(set(feed_rows), key=repr):
        if ds != dataset:
            continue
        for names, vals in records(member, body):
            cells = {}
            for n, v in zip(names, vals):
                cells.setdefault(norm_name(n), v)
            row = [archive, member]
            for col, kind in DECLARED[dataset].items():
                row.append(conv[kind](cells.get(col)))
            out.append(tuple(row))
    return out
