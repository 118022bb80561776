"""Validation of raw order messages and risk-list change requests.

Every message is decoded once into typed fields plus an array of error
structs (``loc``, ``msg``, ``type``). A message is accepted exactly when that
array is empty, so acceptance, rejection details and receipts can never
disagree. Everything runs as built-in expressions inside whole-stage codegen.

Order schema: order_id, user_id and product are JSON strings (empty allowed);
country_code is a string of exactly two code points; amount is a JSON number,
or a string that reads wholly as a decimal number, finite and above zero.
With ``strict`` the amount must be a JSON number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersieve.functions import jsonfields as J

ORDER_TEXT_FIELDS = ("order_id", "user_id", "product")
ORDER_COLUMNS = ("order_id", "user_id", "country_code", "product", "amount")
ERRORS_TYPE = "array<struct<loc:array<string>,msg:string,type:string>>"
TRUE_WORDS = ("true", "1", "yes", "on", "t", "y")
FALSE_WORDS = ("false", "0", "no", "off", "f", "n")


def _error(field: str | None, etype: str, msg: str) -> Column:
    loc = F.array(F.lit("body")) if field is None else F.array(F.lit("body"), F.lit(field))
    return F.struct(loc.alias("loc"), F.lit(msg).alias("msg"), F.lit(etype).alias("type"))


def _string_field_error(k: Column, name: str) -> Column:
    return (
        F.when(k == "absent", _error(name, "missing", "Field required"))
        .when(k != "STRING", _error(name, "string_type", "Input should be a valid string"))
    )


def _amount_error(obj: Column, k: Column, value: Column, strict: bool) -> Column:
    text = F.try_variant_get(obj, "$.amount", "string")
    is_num = J.is_number_kind(k)
    err = F.when(k == "absent", _error("amount", "missing", "Field required"))
    if strict:
        err = err.when(~is_num, _error("amount", "float_type", "Input should be a valid number"))
    else:
        err = (
            err.when(~(is_num | (k == "STRING")), _error("amount", "float_type", "Input should be a valid number"))
            .when((k == "STRING") & text.rlike(J.NON_FINITE_TEXT),
                  _error("amount", "finite_number", "Input should be a finite number"))
            .when((k == "STRING") & ~text.rlike(J.DECIMAL_TEXT),
                  _error("amount", "float_parsing", "Input should be a valid number, unable to parse string as a number"))
        )
    return (
        err.when(~J.is_finite(value), _error("amount", "finite_number", "Input should be a finite number"))
        .when(value <= 0, _error("amount", "greater_than", "Input should be greater than 0"))
    )


def decode_orders(raw: DataFrame, body_col: str = "body", strict: bool = False) -> DataFrame:
    """Add typed order fields, ``malformed`` and the ``errors`` array to raw messages.

    Typed fields hold the key's value when it is of the right JSON type, else
    null; amount reads a JSON number or decimal text.
    """
    def build(o: Column, k: dict[str, Column]) -> dict[str, Column]:
        cc, amount = J.string_value(o, "country_code", k["country_code"]), F.col("_amount")
        cc_err = (
            _string_field_error(k["country_code"], "country_code")
            .when(F.length(cc) < 2, _error("country_code", "string_too_short",
                                           "String should have at least 2 characters"))
            .when(F.length(cc) > 2, _error("country_code", "string_too_long",
                                           "String should have at most 2 characters"))
        )
        field_errors = F.array_compact(F.array(
            _string_field_error(k["order_id"], "order_id"),
            _string_field_error(k["user_id"], "user_id"),
            cc_err,
            _string_field_error(k["product"], "product"),
            _amount_error(o, k["amount"], amount, strict),
        ))
        amount_kind_ok = J.is_number_kind(k["amount"])
        if not strict:
            amount_kind_ok = amount_kind_ok | (k["amount"] == "STRING")
        accepted = (o.isNotNull() & (k["order_id"] == "STRING") & (k["user_id"] == "STRING")
                    & (k["product"] == "STRING") & (k["country_code"] == "STRING") & (F.length(cc) == 2)
                    & amount_kind_ok & J.is_finite(amount) & (amount > 0))
        errors = (F.when(o.isNull(), F.array(_error(None, "json_invalid", "Invalid JSON object")))
                  .when(accepted, F.array().cast(ERRORS_TYPE))
                  .otherwise(field_errors))
        return {
            "malformed": o.isNull(),
            **{f: J.string_value(o, f, k[f]) for f in ("order_id", "user_id", "country_code", "product")},
            "amount": amount,
            "accepted": F.coalesce(accepted, F.lit(False)),
            "errors": errors,
        }

    def values(o: Column, k: dict[str, Column]) -> dict[str, Column]:
        return {"_amount": J.amount_value(o, "amount", k["amount"])}

    return J.decode_once(raw, body_col, (*ORDER_TEXT_FIELDS, "country_code", "amount"), build, values)


def validate_orders(intake: DataFrame, strict: bool = False) -> DataFrame:
    """Accepted order messages as typed orders: request_id, ts, order fields."""
    decoded = decode_orders(intake, strict=strict)
    return decoded.where(F.col("accepted")).select(
        "request_id", F.col("created_at").alias("ts"), *ORDER_COLUMNS)


def order_rejections(intake: DataFrame, strict: bool = False) -> DataFrame:
    """One row per failing check of each rejected message: request_id, loc, msg, type."""
    decoded = decode_orders(intake, strict=strict)
    return (decoded.where(~F.col("accepted"))
            .select("request_id", F.inline("errors")))


def order_receipts(accepted: DataFrame) -> DataFrame:
    """A queued receipt per accepted message."""
    return accepted.select("request_id", F.lit("queued").alias("status"), "order_id")


def decode_risk_updates(raw: DataFrame) -> DataFrame:
    """Typed risk-list change requests with an ``errors`` array."""
    def build(o: Column, k: dict[str, Column]) -> dict[str, Column]:
        kc, kr = k["country_code"], k["is_risk"]
        cc = J.string_value(o, "country_code", kc)
        word = F.lower(F.try_variant_get(o, "$.is_risk", "string"))
        num = F.try_variant_get(o, "$.is_risk", "double")
        is_risk = (
            F.when(kr == "BOOLEAN", F.try_variant_get(o, "$.is_risk", "boolean"))
            .when(J.is_number_kind(kr) & num.isin(0.0, 1.0), num == 1.0)
            .when((kr == "STRING") & word.isin(*TRUE_WORDS), F.lit(True))
            .when((kr == "STRING") & word.isin(*FALSE_WORDS), F.lit(False))
        )
        cc_err = (
            _string_field_error(kc, "country_code")
            .when(F.length(cc) < 2, _error("country_code", "string_too_short",
                                           "String should have at least 2 characters"))
            .when(F.length(cc) > 2, _error("country_code", "string_too_long",
                                           "String should have at most 2 characters"))
        )
        risk_err = (
            F.when(kr == "absent", _error("is_risk", "missing", "Field required"))
            .when(is_risk.isNull(), _error("is_risk", "bool_parsing", "Input should be a valid boolean"))
        )
        errors = F.when(o.isNull(), F.array(_error(None, "json_invalid", "Invalid JSON object"))) \
            .otherwise(F.array_compact(F.array(cc_err, risk_err)))
        return {"country_code": cc, "is_risk": is_risk, "errors": errors}

    return J.decode_once(raw, "body", ("country_code", "is_risk"), build)


def validate_risk_updates(updates: DataFrame) -> DataFrame:
    """Accepted change requests: update_id, posted_at, country_code, is_risk."""
    return (decode_risk_updates(updates).where(F.size("errors") == 0)
            .select("update_id", "posted_at", "country_code", "is_risk"))


def risk_update_rejections(updates: DataFrame) -> DataFrame:
    return (decode_risk_updates(updates).where(F.size("errors") > 0)
            .select("update_id", F.inline("errors")))
