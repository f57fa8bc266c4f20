"""Tool-call JSON: strict parsing, call references, schema validation and canonicalisation."""

import json
from collections.abc import Iterator, Mapping

# An argument of the form {"$ref": "<call id>"} refers to the result of that call.
REFERENCE = "$ref"

# Arguments nested deeper than this are reported as malformed.
MAX_DEPTH = 100

_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}

# Per type: the JSON Schema min and max keywords, and a function giving the quantity they limit.
_BOUNDS = {
    int: ("minimum", "maximum", lambda number: number),
    float: ("minimum", "maximum", lambda number: number),
    str: ("minLength", "maxLength", len),
    list: ("minItems", "maxItems", len),
}
_KEYWORDS = {
    *("type", "enum", "required", "properties", "additionalProperties", "items"),
    *(
        keyword
        for min_key, max_key, _ in _BOUNDS.values()
        for keyword in (min_key, max_key)
    ),
    *("title", "description", "default", "examples"),
}

_ENCODER = json.JSONEncoder(
    sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False
)


def parse(text: str):
    """Parse JSON, reading whole numbers such as 1.0 as integers. Raises `ValueError` if invalid."""
    try:
        value = json.loads(text, parse_float=_parse_number)
    except RecursionError as error:
        raise ValueError("nested too deeply") from error
    level = [value]
    for _ in range(MAX_DEPTH):
        if not (
            level := [child for parent in level for child in _child_values(parent)]
        ):
            canonical(value).encode()  # Rejects NaN, infinities and lone surrogates
            return value
    raise ValueError("nested too deeply")


def canonical(value) -> str:
    """Serialise a value as canonical JSON: sorted keys, no whitespace and minimal escaping."""
    return _ENCODER.encode(value)


def find_references(value) -> Iterator[str]:
    """Yield the ids of the calls whose results a value references."""
    if _is_reference(value):
        yield value[REFERENCE]
    for child in _child_values(value):
        yield from find_references(child)


def check_schema(schema: Mapping | bool) -> None:
    """Raise `ValueError` if the schema uses keywords that `find_violations` does not support."""
    if isinstance(schema, bool):
        return
    if unsupported := schema.keys() - _KEYWORDS:
        raise ValueError(
            f"unsupported schema keywords: {', '.join(sorted(unsupported))}"
        )
    subschemas = (
        schema.get(keyword, True) for keyword in ("items", "additionalProperties")
    )
    for subschema in (*schema.get("properties", {}).values(), *subschemas):
        check_schema(subschema)


def find_violations(value, schema: Mapping | bool, path: str = "$") -> Iterator[str]:
    """Yield the path and keyword of each schema violation. A reference satisfies any type."""
    if schema is False:
        yield f"{path} unexpected"
    if isinstance(schema, bool) or _is_reference(value):
        return
    value_type = type(value)
    allowed = schema.get("type", list(_TYPES))
    if not any(
        value_type in _TYPES[name]
        for name in ([allowed] if type(allowed) is str else allowed)
    ):
        yield f"{path} type"
        return
    if "enum" in schema and canonical(value) not in map(canonical, schema["enum"]):
        yield f"{path} enum"
    if value_type in _BOUNDS:
        min_key, max_key, measure = _BOUNDS[value_type]
        if min_key in schema and measure(value) < schema[min_key]:
            yield f"{path} {min_key}"
        if max_key in schema and measure(value) > schema[max_key]:
            yield f"{path} {max_key}"
    if value_type is list:
        for index, item in enumerate(value):
            yield from find_violations(
                item, schema.get("items", True), f"{path}[{index}]"
            )
    if value_type is dict:
        missing = (name for name in schema.get("required", ()) if name not in value)
        yield from (f"{path}.{name} required" for name in missing)
        properties = schema.get("properties", {})
        additional_schema = schema.get("additionalProperties", True)
        for name, item in value.items():
            yield from find_violations(
                item, properties.get(name, additional_schema), f"{path}.{name}"
            )


def _is_reference(value) -> bool:
    return type(value) is dict and len(value) == 1 and type(value.get(REFERENCE)) is str


def _child_values(value):
    return (
        value.values() if type(value) is dict else value if type(value) is list else ()
    )


def _parse_number(text: str) -> int | float:
    number = float(text)
    return int(number) if number.is_integer() and abs(number) < 2**53 else number
