"""Record-at-a-time reference codec for Avro frames, implemented directly from the specification."""

import io
import json
import struct

_STRUCT_FORMATS = {"float": "<f", "double": "<d"}


def branches(field):
    """Return the primitive types a field allows, one per union branch."""
    members = field["type"] if isinstance(field["type"], list) else [field["type"]]
    return [
        member["type"] if isinstance(member, dict) else member for member in members
    ]


def encode_varint(value):
    remaining = (value << 1) ^ (value >> 63)
    encoded = b""
    while remaining > 0x7F:
        encoded = encoded + bytes([remaining & 0x7F | 0x80])
        remaining = remaining >> 7
    return encoded + bytes([remaining])


def frame(schema_id, fields, values):
    """Encode one value per field as an Avro record in the Confluent wire format."""
    encoded = b"\x00" + schema_id.to_bytes(4, "big")
    for field, value in zip(fields, values, strict=True):
        avro_type = next(
            branch
            for branch in branches(field)
            if (branch == "null") == (value is None)
        )
        if isinstance(field["type"], list):
            encoded += encode_varint(branches(field).index(avro_type))
        if avro_type in ("int", "long"):
            encoded += encode_varint(value)
        elif avro_type == "boolean":
            encoded += bytes([value])
        elif avro_type in _STRUCT_FORMATS:
            encoded += struct.pack(_STRUCT_FORMATS[avro_type], value)
        elif avro_type != "null":
            data = value.encode() if isinstance(value, str) else value
            encoded += encode_varint(len(data)) + data
    return encoded


def read_body(body, fields):
    """Decode one record into a dict, or return None if the body is malformed or has trailing bytes."""
    stream = io.BytesIO(body)

    def read_bytes(size):
        if not 0 <= size <= len(body) - stream.tell():
            raise ValueError("bytes are missing")
        return stream.read(size)

    def read_varint(bits):
        zigzag = 0
        for shift in range(0, bits, 7):
            byte = read_bytes(1)[0]
            zigzag |= (byte & 0x7F) << shift
            if byte < 0x80 and zigzag < 2**bits:
                return (zigzag >> 1) ^ -(zigzag & 1)
        raise ValueError("the number is too large")

    readers = {
        "null": lambda: None,
        "boolean": lambda: {0: False, 1: True}[read_bytes(1)[0]],
        "int": lambda: read_varint(32),
        "long": lambda: read_varint(64),
        "float": lambda: struct.unpack("<f", read_bytes(4))[0],
        "double": lambda: struct.unpack("<d", read_bytes(8))[0],
        "bytes": lambda: read_bytes(read_varint(64)),
        "string": lambda: read_bytes(read_varint(64)).decode(),
    }
    record = {}
    try:
        for field in fields:
            branch_index = read_varint(64) if isinstance(field["type"], list) else 0
            record[field["name"]] = readers[
                dict(enumerate(branches(field)))[branch_index]
            ]()
    except (ValueError, KeyError):
        return None
    return record if stream.tell() == len(body) else None


def read_frame(value, topic, schema_versions):
    """Decode a frame and return its `payload` and `writer` schema, or the failure `reason`."""
    if len(value) < 5:
        return {"reason": "too_short"}
    if value[0] != 0:
        return {"reason": "bad_magic"}
    header = {"frame_schema_id": int.from_bytes(value[1:5], "big")}
    writer_schema = next(
        (
            row
            for row in schema_versions
            if row["schema_id"] == header["frame_schema_id"]
        ),
        None,
    )
    if writer_schema is None:
        return header | {"reason": "unknown_schema"}
    if writer_schema["subject"] != f"{topic}-value":
        return header | {"reason": "wrong_subject"}
    payload = read_body(value[5:], json.loads(writer_schema["definition"])["fields"])
    return header | (
        {"reason": "bad_body"}
        if payload is None
        else {"payload": payload, "writer": writer_schema}
    )
