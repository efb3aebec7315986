"""Pure-Python reference implementation of snapshot parsing and cleaning, without Spark."""

from __future__ import annotations

import datetime as dt
import json
import re
import struct
from pathlib import Path, PurePosixPath

import pyarrow.parquet as pq

from shelfline.config import CATEGORY_RULES, STAR_SHARE_FIELDS

WHITESPACE = " \t\n\x0b\f\r"
LINE_BREAKS = "\n\r\x85\u2028\u2029"
ESCAPES = {"b": "\b", "f": "\f", "n": "\n", "r": "\r", "t": "\t"}
LITERALS = {"true": True, "false": False, "null": None}


class JsonObject(list):
    """A JSON object stored as ordered key-value pairs, including duplicate keys."""

    def last(self, name: str):
        return next(
            (value for key, value in reversed(self) if key.lower() == name), None
        )


class JsonFloat:
    """A JSON number with a fraction or an exponent, preserved as its source text."""

    def __init__(self, text: str):
        self.text = text

    def __eq__(self, other) -> bool:
        return isinstance(other, JsonFloat) and self.text == other.text


class LenientJsonParser:
    def __init__(self, text: str):
        self.text, self.at = text, 0

    def take(self, pattern: str) -> str | None:
        self.at = (
            re.compile(r"(?:[ \t\r\n]|//[^\r\n]*|/\*.*?\*/)*+", re.S)
            .match(self.text, self.at)
            .end()
        )
        match = re.compile(pattern, re.S).match(self.text, self.at)
        if match:
            self.at = match.end()
        return match and match.group()

    def expect(self, pattern: str) -> str:
        token = self.take(pattern)
        if not token:
            raise ValueError(f"expected {pattern} at {self.at}")
        return token

    def string(self) -> str | None:
        quoted = self.take(r""""(?:[^"\\\x00-\x1f]|\\.)*"|'(?:[^'\\\x00-\x1f]|\\.)*'""")
        if not quoted:
            return None

        def unescape(match):
            code = match.group(1)
            return chr(int(code[1:], 16)) if len(code) == 5 else ESCAPES.get(code, code)

        text = re.sub(r"\\(u[0-9a-fA-F]{4}|.)", unescape, quoted[1:-1], flags=re.S)
        return text.encode("utf-16", "surrogatepass").decode("utf-16")

    def items(self, closing: str, parse_item) -> list:
        elements = []
        if not self.take(closing):
            elements.append(parse_item())
            while self.expect(f",|{closing}") == ",":
                elements.append(parse_item())
        return elements

    def pair(self) -> tuple:
        key = self.string()
        key = self.expect(r"\w+") if key is None else key
        self.expect(":")
        return key, self.value()

    def value(self):
        if self.take(r"\["):
            return self.items(r"\]", self.value)
        if self.take(r"\{"):
            return JsonObject(self.items(r"\}", self.pair))
        if (text := self.string()) is not None:
            return text
        token = self.expect(
            r"true|false|null|-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?"
        )
        if token in LITERALS:
            return LITERALS[token]
        return int(token) if token.lstrip("-").isdigit() else JsonFloat(token)


def parse_records(body: str) -> list[JsonObject] | None:
    """Parse a file body into records, or return None if it is corrupt."""
    try:
        value = LenientJsonParser(body).value()
    except ValueError:
        return None
    records = [value] if isinstance(value, JsonObject) else value
    is_record_list = isinstance(records, list) and all(
        isinstance(item, JsonObject) for item in records
    )
    return records if is_record_list else None


def to_text(value) -> str | None:
    return value if value is None or isinstance(value, str) else _to_json_text(value)


def _to_json_text(value) -> str:
    if isinstance(value, JsonObject):
        return (
            "{"
            + ",".join(
                f"{_to_json_text(key)}:{_to_json_text(item)}" for key, item in value
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(_to_json_text, value)) + "]"
    return (
        value.text
        if isinstance(value, JsonFloat)
        else json.dumps(value, ensure_ascii=False)
    )


def json_type_name(value) -> str:
    type_names = {
        type(None): "null",
        bool: "boolean",
        str: "string",
        list: "array",
        JsonObject: "object",
    }
    return type_names.get(type(value), "number")


def clean_name(name: str | None) -> str:
    name = name or ""
    for opening, closing in ("[]", "{}", "()"):
        cleaned, pos = "", 0
        while pos < len(name):
            end = name.find(closing, pos) if name[pos] == opening else -1
            if end >= 0 and not set(name[pos:end]) & set(LINE_BREAKS):
                pos = len(name) - len(name[end + 1 :].lstrip(WHITESPACE))
            else:
                cleaned, pos = cleaned + name[pos], pos + 1
        name = cleaned
    return " ".join(word for word in re.split(f"[{WHITESPACE}]", name) if word)


def parse_integer(
    text: str | None, symbol: str = "", bits: int = 32, fraction: bool = True
) -> int | None:
    number = (text or "").replace(symbol, "").strip(WHITESPACE)
    if not re.fullmatch(
        r"[+-]?[0-9]+(\.[0-9]*)?" if fraction else r"[+-]?[0-9]+", number
    ):
        return None
    value = int(number.split(".")[0])
    return value if -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) else None


def parse_indicator(text: str | None, **kwargs) -> int | None:
    return {"true": 1, "false": 0}.get(text, parse_integer(text, **kwargs))


def parse_rating(text: str | None) -> float | None:
    number = text.strip(WHITESPACE) if text else "0"
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", number):
        return None
    return struct.unpack("f", struct.pack("f", float(number)))[0]


def parse_capacity(text: str | None) -> float | None:
    if text is None:
        return None
    if "옵션" in text:
        text = re.split("[옵션]", text.split("옵션", 1)[1])[0]
    matches = re.findall(r"([0-9]+(?:\.[0-9]+)?) *(?:ml|mL|g)(?: *\* *([0-9]+))?", text)
    return float(sum(float(amount) * int(count or 1) for amount, count in matches))


def parse_timestamp(text: str | None) -> dt.datetime | None:
    try:
        timestamp = dt.datetime.strptime(text or "", "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return timestamp if timestamp.isoformat(" ") == text else None


def resolve_created_at(text: str | None, path: str) -> str | None:
    digits = path.removesuffix(".json")[-6:]
    digits = digits if re.fullmatch("[0-9]{6}", digits) else "000000"
    created_at = (
        parse_timestamp(text) and f"{text[:10]} {digits[:2]}:{digits[2:4]}:{digits[4:]}"
    )
    return created_at if parse_timestamp(created_at) else None


def category(record_category: str | None, path: str) -> str | None:
    matching_rules = [rule for rule in CATEGORY_RULES if rule.keyword in path.lower()]
    is_ranking_file = PurePosixPath(path).name.startswith("rank")
    candidates = [
        rule.label for rule in matching_rules if is_ranking_file and rule.overrides
    ]
    candidates += [record_category] * (record_category is not None) + [
        rule.label for rule in matching_rules
    ]
    return candidates[0] if candidates else None


def _coalesce(*values):
    return next((value for value in values if value is not None), None)


def clean_file(path: str, body: str) -> dict[str, list[dict]]:
    """Return the product, flag and review rows of one file, each with its source `path`."""
    tables = {"product": [], "flag": [], "reviewDetail": []}
    for record in parse_records(body) or []:
        get_field = {key.lower(): to_text(value) for key, value in record}.get
        name = clean_name(get_field("goodsname"))
        if not name:
            continue
        created_at = resolve_created_at(get_field("createdat"), path)
        category_label = category(get_field("category"), path)
        sale_price = parse_integer(get_field("saleprice"), ",") or 0
        is_unranked = path.startswith("raw_data/pb/") and get_field("rank") is None
        tables["product"].append(
            {
                "path": path,
                "brandname": get_field("brandname") or "",
                "ispb": parse_indicator(get_field("ispb"), bits=16) or 0,
                "goodsname": name,
                "saleprice": sale_price,
                "originalprice": parse_integer(get_field("originalprice"), ",")
                or sale_price,
                "issoldout": parse_indicator(get_field("issoldout"), bits=16) or 0,
                "createdat": created_at or "",
                "category": category_label or "",
                "rank": (
                    None if is_unranked else parse_integer(get_field("rank"), ",") or 0
                ),
                "totalcomment": _coalesce(
                    get_field("totalcomment"), get_field("totalcoment"), ""
                ),
                "numofreviews": parse_integer(get_field("numofreviews"), ",") or 0,
                "avgreview": parse_rating(get_field("avgreview")),
                **{
                    key: parse_integer(get_field(key), "%") or 0
                    for key in STAR_SHARE_FIELDS
                },
                "capacity": parse_capacity(get_field("capacity")),
                "detail": get_field("detail") or "",
                "ingredients": _coalesce(
                    get_field("ingredients"), get_field("ingredient"), ""
                ),
            }
        )
        parent_keys = {"path": path, "goodsname": name, "createdat": created_at}
        flags = record.last("flaglist")
        for flag in flags.split(",") if isinstance(flags, str) else flags or []:
            tables["flag"].append({**parent_keys, "flagname": to_text(flag)})
        review_items = _coalesce(
            record.last("reviewdetail"), record.last("review_detail")
        )
        for item in review_items if json_type_name(review_items) == "array" else []:
            if item is not None:
                item = item if isinstance(item, JsonObject) else JsonObject()
                aspect, answer, gauge = (
                    to_text(item.last(key)) for key in ("type", "value", "gauge")
                )
                review_fields = {
                    "type": aspect,
                    "value": answer,
                    "gauge": parse_integer(gauge, "%", fraction=False),
                }
                tables["reviewDetail"].append(
                    {**parent_keys, **review_fields, "category": category_label}
                )
    return tables


def clean_files(files: dict[str, str]) -> dict[str, list[dict]]:
    cleaned = [clean_file(path, body) for path, body in files.items()]
    return {
        table_name: [row for tables in cleaned for row in tables[table_name]]
        for table_name in ("product", "flag", "reviewDetail")
    }


def skip_reason(path: str, directories: set[str]) -> str | None:
    """Return why a file is excluded from every daily run, or None if it is eligible."""
    directory, _, name = path.rpartition("/")
    digits = next(
        (match for match in re.findall("[0-9]+", name) if len(match) == 8), ""
    )
    file_date = parse_timestamp(f"{digits[:4]}-{digits[4:6]}-{digits[6:]} 00:00:00")
    return (
        "unlisted_directory"
        if directory not in directories
        else None if file_date else "no_date"
    )


def build_ledger(files: dict[str, str], directories: set[str]) -> list[tuple]:
    entries = []
    for path, body in files.items():
        records, counts = parse_records(body), [0] * 5
        failure_reason = "corrupt" if body else "empty"
        outcome = skip_reason(path, directories) or (
            failure_reason if records is None else "cleaned"
        )
        if outcome == "cleaned":
            dropped_count = sum(
                not clean_name(to_text(record.last("goodsname"))) for record in records
            )
            counts = [
                len(records),
                dropped_count,
                *map(len, clean_file(path, body).values()),
            ]
        entries.append((path, len(body.encode()), outcome, *counts))
    return entries


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def read_file_bodies(data_dir: str, table: str = "snapshot_files") -> dict[str, str]:
    return {row["path"]: row["body"] for row in read_rows(data_dir, table)}


def write_files(root: Path, files: dict[str, str]) -> None:
    for path, body in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(body.encode())
