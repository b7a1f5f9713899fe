"""Hash keys: the order item key and dimension version keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bazaar.functions.cleaning import plain_decimal_text


def md5_of(*parts: Column) -> Column:
    """Lower-case hex MD5 of the parts joined by '-', NULL parts as ''."""
    return F.md5(F.concat_ws("-", *[F.coalesce(p.cast("string"), F.lit("")) for p in parts]))


def order_item_key(order_id, customer_id, order_ts, status, currency, product_id,
                   quantity_dec: Column, unit_price_dec: Column) -> Column:
    """Key of a raw order item: trimmed text fields, then the two numbers as plain decimals."""
    texts = [F.trim(F.col(c) if isinstance(c, str) else c)
             for c in (order_id, customer_id, order_ts, status, currency, product_id)]
    return md5_of(*texts, plain_decimal_text(quantity_dec), plain_decimal_text(unit_price_dec))


def version_key(entity_id: Column | str, valid_from: Column | str) -> Column:
    """Surrogate key of a dimension version: MD5 of 'id-yyyy-MM-dd HH:mm:ss'."""
    eid = F.col(entity_id) if isinstance(entity_id, str) else entity_id
    vf = F.col(valid_from) if isinstance(valid_from, str) else valid_from
    return md5_of(eid, F.date_format(vf, "yyyy-MM-dd HH:mm:ss"))
