"""Parse JSON that may be truncated, wrapped or mistyped, without failing the task.

`parse_object` reads only the requested fields. A field of the wrong type becomes null without affecting the others.
Numeric types are strict: quoted digits aren't a number, and a fraction isn't an integer. `string` is lenient
and returns the text of any value; use `strict_fields_ddl` and `extract_strict_values` to accept only JSON strings.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Types that must be parsed as a variant for strict type checking, mapped to the accepted variant schemas.
_VARIANT_TYPES = {
    "string": "'STRING'",
    "array<string>": "'ARRAY<STRING>', 'ARRAY<VOID>'",
}


def parse_object(document: Column, fields_ddl: str) -> Column:
    """Parse `document` into a struct with schema `fields_ddl`; null unless it is exactly one well-formed JSON object.

    On its own, `from_json` returns a partial result for a truncated document and ignores trailing content after a
    complete one. To detect both, the document is parsed as the first of two array elements. The second is a sentinel
    holding the document's hash, so the document itself can't forge it.
    """
    checksum = F.xxhash64(document)
    wrapped_json = F.concat(
        F.lit("["), document, F.lit(',{"_seal":'), checksum.cast("string"), F.lit("}]")
    )
    parsed_pair = F.from_json(
        wrapped_json, f"array<struct<{fields_ddl}, _seal bigint>>", _STANDARD_JSON
    )

    def unwrap_if_valid(parsed: Column) -> Column:
        return F.when(
            (F.size(parsed) == 2) & (F.get(parsed, 1)["_seal"] == checksum),
            parsed[0].dropFields("_seal"),
        )

    return F.transform(F.array(parsed_pair), unwrap_if_valid)[0]


def strict_fields_ddl(field_types: Mapping[str, str]) -> str:
    """Build the DDL to pass to `parse_object` for fields that will be read by `extract_strict_values`."""
    return ", ".join(
        f"{name} {'variant' if dtype in _VARIANT_TYPES else dtype}"
        for name, dtype in field_types.items()
    )


def extract_strict_values(
    struct_col: str, field_types: Mapping[str, str]
) -> dict[str, Column]:
    """Extract the fields of `struct_col` as `field_types`. Values of any other JSON type become null."""

    def build_field_expr(field: str, dtype: str) -> str:
        if dtype not in _VARIANT_TYPES:
            return field
        return f"if(schema_of_variant({field}) IN ({_VARIANT_TYPES[dtype]}), try_cast({field} AS {dtype}), NULL)"

    return {
        name: F.expr(build_field_expr(f"{struct_col}.{name}", dtype))
        for name, dtype in field_types.items()
    }


def get_field_json(document: Column, parsed: Column, name: str) -> Column:
    """Return the JSON text of a field that was read from `document` into `parsed` as `string`.

    The parsed value is already JSON unless the field is itself a string, in which case its quotes were stripped.
    Only documents where this may have happened are parsed again.
    """
    text = parsed[name]
    reparsed_json = F.to_json(parse_object(document, f"{name} variant")[name])
    # A JSON string can't contain an unescaped quote, so most documents skip the regex search as well.
    may_be_string = text.isNotNull() & (
        ~text.startswith('{"') | document.contains("\\")
    )
    return F.when(
        may_be_string & document.rlike(rf'"{name}"\s*:\s*"'), reparsed_json
    ).otherwise(text)


def has_field(document: Column, parsed: Column, name: str) -> Column:
    """Return whether the JSON object contains the field, even if its value is null or has the wrong type."""
    return parsed[name].isNotNull() | (
        parsed.isNotNull() & F.array_contains(F.json_object_keys(document), name)
    )
