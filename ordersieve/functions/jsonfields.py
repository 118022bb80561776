"""Typed access to fields of JSON text, without Python UDFs.

Messages arrive as JSON text. ``try_parse_json`` turns a strict RFC 8259
document into a VARIANT (it rejects repeated keys, bare NaN/Infinity tokens and
truncated text). The helpers here expose, per field, whether the key is absent,
JSON null, a string, a number or something else, so validation can explain
every failing field and normalisation can apply per-type defaults.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A JSON number written as text: sign, digits, optional fraction and exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Text that a lenient float parser reads as infinity or not-a-number.
NON_FINITE_TEXT = r"(?i)^[+-]?(inf|infinity|nan)$"

NUMBER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def in_brackets(text: Column) -> Column:
    """VARIANT of ``[text]``, the form in which ``object_alone`` takes a text."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))


def object_alone(text: Column, as_element: Column) -> Column:
    """VARIANT of ``text`` when it is exactly one JSON object, else null.

    ``try_parse_json`` stops after the first complete value and ignores what
    follows, so the text is parsed as ``[text]``. After the object, a ``}``
    breaks that form and a comma adds a second element. Only a ``]`` can close
    it early, so text that has one must also parse as ``{"v": text}``, which a
    ``]`` after the object breaks.
    """
    starts = text.rlike(r"^[ \t\n\r]*\{") & text.rlike(r"\}[ \t\n\r]*$")
    alone = F.try_variant_get(as_element, "$[1]", "variant").isNull()
    as_member = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    whole = ~F.contains(text, F.lit("]")) | as_member.isNotNull()
    return F.when(starts & alone & whole, F.try_variant_get(as_element, "$[0]", "variant"))


def field(obj: Column, name: str) -> Column:
    """The field as VARIANT; SQL null when absent, variant null when JSON null."""
    return F.try_variant_get(obj, f"$.{name}", "variant")


def kind(obj: Column, name: str) -> Column:
    """'absent', 'null', or the variant type name (STRING, BIGINT, DECIMAL(p,s), ...)."""
    # A JSON null has the type VOID. Inside the type of an object or array the word is of no account.
    return F.coalesce(F.replace(F.schema_of_variant(field(obj, name)), F.lit("VOID"), F.lit("null")), F.lit("absent"))


def is_number_kind(k: Column) -> Column:
    return k.isin(*NUMBER_KINDS) | k.startswith("DECIMAL")


def string_value(obj: Column, name: str, k: Column) -> Column:
    """The field's text when it is a JSON string, else null."""
    return F.when(k == "STRING", F.try_variant_get(obj, f"$.{name}", "string"))


def number_text(obj: Column, name: str, source: Column) -> Column:
    """A number as the message writes it (1e3, 1.10), where parsing would rewrite it.

    The text after the key is taken if it has the parsed value, which tells it
    from a key of the same name inside another field.
    """
    pattern = rf'(?<!\\)"{name}"[ \t\n\r]*:[ \t\n\r]*(-?[0-9][0-9.eE+-]*)'
    value = F.try_variant_get(obj, f"$.{name}", "double")
    written = F.filter(F.regexp_extract_all(source, F.lit(pattern), F.lit(1)), lambda t: t.try_cast("double") == value)
    return F.coalesce(F.try_element_at(written, F.lit(1)), F.try_variant_get(obj, f"$.{name}", "string"))


def text_value(obj: Column, name: str, k: Column, source: Column) -> Column:
    """The field as text: strings as they are, numbers as ``source`` writes them, others as JSON text."""
    return (
        F.when(k == "STRING", F.try_variant_get(obj, f"$.{name}", "string"))
        .when(is_number_kind(k), number_text(obj, name, source))
        .when(k.isin("absent", "null"), F.lit(None).cast("string"))
        .otherwise(F.to_json(field(obj, name)))
    )


def amount_value(obj: Column, name: str, k: Column) -> Column:
    """A JSON number, or a string that reads wholly as a decimal number, as a double."""
    text = F.try_variant_get(obj, f"$.{name}", "string")
    return (
        F.when(is_number_kind(k), F.try_variant_get(obj, f"$.{name}", "double"))
        .when((k == "STRING") & text.rlike(DECIMAL_TEXT), text.try_cast("double"))
    )


def is_finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def decode_once(raw: DataFrame, text_col: str, fields: tuple[str, ...],
                build: Callable[[Column, dict[str, Column]], dict[str, Column]],
                values: Callable[[Column, dict[str, Column]], dict[str, Column]] | None = None) -> DataFrame:
    """Parse ``text_col`` once per row and add the columns ``build`` returns.

    The parsed VARIANT and the per-field kinds are produced by generators
    (``inline`` of a one-element array), which materialise them as columns:
    later filters on decoded columns cannot be pushed below the parse and
    re-run it per reference. ``build``'s columns are plain projections, so
    columns a query does not use are pruned and the rest are code-generated.
    What several of them refer to and is slow to read, such as a number or a
    time, belongs in ``values``: it is computed once per row in the same way.
    """
    # A column of its own, since the check and the object both read it.
    bracketed = raw.withColumn("_in_brackets", in_brackets(F.col(text_col)))
    whole = object_alone(F.col(text_col), F.col("_in_brackets"))
    parsed = bracketed.select(*raw.columns, F.inline(F.array(F.struct(whole.alias("_obj")))))
    kinds = F.struct(*[kind(F.col("_obj"), f).alias(f"_k_{f}") for f in fields])
    typed = parsed.select(*raw.columns, "_obj", F.inline(F.array(kinds)))
    found = {f: F.col(f"_k_{f}") for f in fields}
    if values is not None:
        slow = F.struct(*[c.alias(n) for n, c in values(F.col("_obj"), found).items()])
        typed = typed.select("*", F.inline(F.array(slow)))
    built = build(F.col("_obj"), found)
    return typed.select(*raw.columns, *[c.alias(n) for n, c in built.items()])
