"""Lossless text serialization of Arrow values of any type, so rows with different schemas can share one table."""

import json

import pyarrow as pa


def cells_to_text(cells: pa.ChunkedArray) -> pa.ChunkedArray:
    """Serialize cells to strings that are equal if and only if the values are. Nested and binary values become JSON."""
    text = cells.cast(_surrogate_type(cells.type, False)).cast(
        _surrogate_type(cells.type, True)
    )
    if text.type == pa.string():
        return text
    encode = json.JSONEncoder(
        ensure_ascii=False, default=lambda binary: {"": binary.hex()}
    ).encode
    return pa.chunked_array(
        [[None if cell is None else encode(cell) for cell in text.to_pylist()]],
        pa.string(),
    )


def cells_from_text(cells: list[str | None], data_type: pa.DataType) -> pa.Array:
    """Deserialize strings produced by :func:`cells_to_text` into an array of ``data_type``."""
    text_type = _surrogate_type(data_type, True)
    if text_type != pa.string():
        decode = json.JSONDecoder(
            object_hook=lambda item: bytes.fromhex(item[""]) if "" in item else item
        ).decode
        cells = [cell and _map_entries_to_tuples(decode(cell)) for cell in cells]
    return (
        _propagate_struct_nulls(pa.array(cells, text_type))
        .cast(_surrogate_type(data_type, False))
        .cast(data_type)
    )


def _surrogate_type(data_type: pa.DataType, as_text: bool) -> pa.DataType:
    """Map times and durations to integers, or all non-binary leaf types to strings if ``as_text``, keeping nesting."""
    if isinstance(data_type, pa.BaseExtensionType):
        return _surrogate_type(data_type.storage_type, as_text)
    if pa.types.is_dictionary(data_type):
        return _surrogate_type(data_type.value_type, as_text)
    if pa.types.is_struct(data_type):
        return pa.struct(
            [(field.name, _surrogate_type(field.type, as_text)) for field in data_type]
        )
    if pa.types.is_map(data_type):
        return pa.map_(
            _surrogate_type(data_type.key_type, as_text),
            _surrogate_type(data_type.item_type, as_text),
        )
    if pa.types.is_nested(data_type):
        return pa.list_(_surrogate_type(data_type.value_type, as_text))
    if "binary" in str(data_type):
        return pa.binary()
    if as_text:
        return pa.string()
    if pa.types.is_time(data_type) or pa.types.is_duration(data_type):
        return pa.int32() if data_type.bit_width == 32 else pa.int64()
    return data_type


def _propagate_struct_nulls(array: pa.Array) -> pa.Array:
    """Set the fields of null structs to null. Arrow fills them with empty strings, which fail numeric casts."""
    if pa.types.is_struct(array.type):
        fields = [_propagate_struct_nulls(field) for field in array.flatten()]
        return pa.StructArray.from_arrays(
            fields, fields=list(array.type), mask=array.is_null()
        )
    if pa.types.is_map(array.type):
        return pa.MapArray.from_arrays(
            array.offsets,
            array.keys,
            _propagate_struct_nulls(array.items),
            mask=array.is_null(),
        )
    if pa.types.is_list(array.type):
        return pa.ListArray.from_arrays(
            array.offsets, _propagate_struct_nulls(array.values), mask=array.is_null()
        )
    return array


def _map_entries_to_tuples(value: object) -> object:
    """Recursively convert lists to tuples, since Arrow only accepts map entries as tuples."""
    if isinstance(value, dict):
        return {key: _map_entries_to_tuples(item) for key, item in value.items()}
    return (
        tuple(map(_map_entries_to_tuples, value)) if isinstance(value, list) else value
    )
