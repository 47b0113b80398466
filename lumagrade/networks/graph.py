"""Serialise a list of standard operators as an ONNX model.

The numbers in this module are the field numbers and type codes of the public ``onnx.proto``.
"""

from collections.abc import Mapping, Sequence

import numpy as np

_FLOAT = 1
_IR_VERSION = 8
_OPSET_VERSION = 17
# Python type of an attribute -> (field number for its value, type code).
_ATTRIBUTE_TYPES = {int: (3, 2), list: (8, 7)}


class Graph:
    """An ONNX graph with nodes in execution order. Values are referenced by name."""

    def __init__(self):
        self._nodes: list[dict] = []

    def add(self, operator: str, *inputs: str, **attributes: int | list[int]) -> str:
        """Append an operator and return the name of its output."""
        output = f"{operator}_{len(self._nodes)}"
        self._nodes.append(
            {
                1: list(inputs),
                2: output,
                4: operator,
                5: list(map(_attribute_proto, attributes.items())),
            }
        )
        return output

    def to_model(
        self,
        inputs: Sequence[str],
        output: str,
        constants: Mapping[str, np.ndarray],
        shapes: Mapping[str, Sequence[int | str]] | None = None,
    ) -> bytes:
        """Serialise the graph. Every name that no operator produces must be an input or a constant.

        ``shapes`` optionally declares input shapes, with an integer for a fixed dimension and a name for a dynamic one.
        """
        graph = {
            1: self._nodes,
            2: "network",
            5: [_tensor_proto(name, values) for name, values in constants.items()],
            11: [_float_value_info(name, (shapes or {}).get(name)) for name in inputs],
            12: _float_value_info(output),
        }
        return _encode_message({1: _IR_VERSION, 7: graph, 8: {2: _OPSET_VERSION}})


def _attribute_proto(named: tuple[str, int | list[int]]) -> dict:
    name, value = named
    field_number, type_code = _ATTRIBUTE_TYPES[type(value)]
    return {1: name, field_number: value, 20: type_code}


def _tensor_proto(name: str, values: np.ndarray) -> dict:
    return {
        1: list(values.shape),
        2: _FLOAT,
        8: name,
        9: values.astype("<f4", copy=False).tobytes(),
    }


def _float_value_info(name: str, shape: Sequence[int | str] | None = None) -> dict:
    shape_field = (
        {2: {1: [{1 if isinstance(dim, int) else 2: dim} for dim in shape]}}
        if shape
        else {}
    )
    return {1: name, 2: {1: {1: _FLOAT} | shape_field}}


def _encode_message(fields: dict) -> bytes:
    """Encode ``{field number: value}`` as a Protocol Buffers message. Lists become repeated fields."""
    parts = []
    for field_number, values in fields.items():
        for value in values if isinstance(values, list) else [values]:
            if isinstance(value, int):
                parts += [_encode_varint(field_number << 3), _encode_varint(value)]
                continue
            if not isinstance(value, bytes):
                value = (
                    value.encode() if isinstance(value, str) else _encode_message(value)
                )
            parts += [
                _encode_varint(field_number << 3 | 2),
                _encode_varint(len(value)),
                value,
            ]
    return b"".join(parts)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
