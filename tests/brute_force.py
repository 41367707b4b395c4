"""A plain Python reference implementation of ingestion, used to verify the Spark jobs."""

import io
import re
import zipfile
from dataclasses import dataclass, field

import pyarrow.parquet as pq

EXPECTED_NAME = re.compile(
    r"(dfp|itr|fre)_cia_aberta_(201\d|202[0-5])\.zip|cad_cia_aberta\.csv"
)


def parse_csv(text: str) -> list[list[str]]:
    records = []
    fields = []
    value = ""
    state = "line start"
    for position, char in enumerate(text + "\n"):
        if state == "quoted":
            state, value = ("closed", value) if char == '"' else (state, value + char)
        elif char == '"' and state != "plain":
            state, value = "quoted", value + char * (state == "closed")
        elif char == ";":
            fields = [*fields, value]
            value = ""
            state = "field start"
        elif char == "\n":
            if state != "line start":
                records.append([*fields, value])
            fields, value, state = [], "", "line start"
        elif text[position : position + 2] != "\r\n":
            state, value = "plain", value + char
    return records


@dataclass
class Member:
    name: str
    table: str
    size: int
    outcome: str = "loaded"
    header: list[str] = field(default_factory=list)
    records: list[list[str]] = field(default_factory=list)

    @property
    def columns(self) -> list[str]:
        return [name.lower() for name in self.header]

    @property
    def kept(self) -> list[list[str | None]]:
        width = len(self.header)
        padded = [record + [""] * (width - len(record)) for record in self.records]
        return [
            [value or None for value in record]
            for record in padded
            if len(record) == width
        ]


@dataclass
class Archive:
    name: str
    file: dict
    year: int
    status: str = "OK"
    members: list[Member] = field(default_factory=list)

    @property
    def finished(self) -> bool:
        return bool(self.members) and all(
            member.outcome == "loaded" for member in self.members
        )


def parse_delivery(file: dict) -> Archive:
    dataset = file["file_name"][:3]
    year = 0 if dataset == "cad" else int(file["file_name"][-8:-4])
    archive = Archive(f"{file['folder']}/{file['file_name']}", file, year)
    sizes = {file["file_name"]: len(file["content"])}
    if year:
        try:
            zf = zipfile.ZipFile(io.BytesIO(file["content"]))
            sizes = {
                n: zf.getinfo(n).file_size for n in zf.namelist() if n[-4:] == ".csv"
            }
            archive.status = "OK" if sizes else "WARNING"
        except zipfile.BadZipFile:
            archive.status, sizes = "ERROR", {}
    for name, size in sizes.items():
        table = "".join("".join(name.lower().split(".csv")).split(f"_{year}"))
        member = Member(
            name, table if table[:3] == dataset else f"{dataset}_{table}", size
        )
        try:
            content = zf.read(name) if year else file["content"]
            member.header, *member.records = parse_csv(content.decode("cp1252"))
        except zipfile.BadZipFile:
            member.outcome = "damaged"
        except UnicodeDecodeError:
            member.outcome = "bad_encoding"
        except ValueError:
            member.outcome = "no_header"
        archive.members.append(member)
    return archive


def read_deliveries(data_dir: str) -> list[Archive]:
    """Return all deliveries with an expected file name, oldest first."""
    files = pq.read_table(f"{data_dir}/landed_files.parquet").to_pylist()
    files.sort(key=lambda file: (file["modified_at"], file["file_id"]))
    return [
        parse_delivery(file)
        for file in files
        if EXPECTED_NAME.fullmatch(file["file_name"])
    ]


def read_current_archives(data_dir: str) -> list[Archive]:
    """Return the latest delivery of each archive, in load order."""
    latest = {archive.name: archive for archive in read_deliveries(data_dir)}
    return sorted(latest.values(), key=lambda archive: (archive.year, archive.name))


def get_loaded_members(archives: list[Archive]) -> list[tuple[Archive, Member]]:
    return [
        (archive, member)
        for archive in archives
        for member in sorted(archive.members, key=lambda member: member.name)
        if member.outcome == "loaded"
    ]


def find_new_columns(archives: list[Archive]) -> dict[tuple[str, str], list[str]]:
    columns_by_table, new_columns = {}, {}
    for archive, member in get_loaded_members(archives):
        seen = columns_by_table.setdefault(member.table, set(member.columns))
        new_columns[archive.name, member.name] = sorted(set(member.columns) - seen)
        seen.update(member.columns)
    return new_columns


def get_expected_rows(archives: list[Archive]) -> dict[tuple[str, str], list[dict]]:
    """Return the expected raw rows keyed by (table, archive), omitting empty groups."""
    expected_rows = {}
    for archive, member in get_loaded_members(archives):
        for record in member.kept:
            row = dict(zip(member.columns, record))
            expected_rows.setdefault((member.table, archive.name), []).append(row)
    return expected_rows
