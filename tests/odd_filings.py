"""Generators for small test tables with far more data quality issues than real filings.

All data is synthetic, including the invalid values and corrupt archives.
"""

import random
import zipfile
from datetime import datetime, timedelta
from pathlib import Path

from ledgerlake.presets import ANNUAL_TABLES, FINISHED_MESSAGE, USUAL_TITLES
from tests.support import (
    company,
    make_landed_file,
    filter_by_table,
    make_raw_line,
    write_tables,
    build_zip,
)

CODES = """
    1 1.01 1.01.01 1.01.02 1.01.02.01 1.02 1.02.03.04 1.02.03.04.05.06.07.08 1.1 1.010 10 10.01
    2 2.01 2.01.01 2.02 2.03 2.03.01 2.03.01.01
    3.01 3.02 3.03 3.04 3.04.01 3.04.02 3.04.1 3.04.1.2 3.04.001 3.11 3.99 3.99.01 3.991
    4.01 5.01 5.01.01 7.01 7.01.01
    6.01 6.01.01 6.02 6.03 6.04 6.05 6.05.01 6.05.02
""".split()
DATES = [
    "2016-02-29",
    "2017-02-28",
    "2017-12-31",
    "2018-02-28",
    "2018-12-31",
    "2021-12-31",
]
AMOUNTS = [
    *"0 0.9 -1.9 1 1 2 2 3 -1 100 101 1000 1001 1010 2000 200000 0.005 -0.015 0.01".split(),
    *["1.9999999999", "0.0000000001", "9999999999999.9999999999", " 7 ", "007", "-0.0"],
    *[None, "", " nan "],
]
LABELS = [
    *["Ativo Total", "ATIVO TOTAL", "ativo  total ", "Intangível", "Intangi\u0301vel"],
    *[
        "Receita Bruta",
        "Receita\r\nLíquida",
        "Caixa Gerado nas Operações",
        "Ativo Total",
    ],
    *["INTANGIVEL", "Outros", "\uffee", "\U0001f4b0", "x" * 101, "", None],
]
SECTORS = [
    "Energia",
    "Varejo",
    "Água",
    None,
    "Bancos",
    "bancos",
    "Adm. de\nImóveis",
    "AdmX Imóv",
]
INVALID_VALUES = {
    "cnpj_cia": [None, "", "C1 "],
    "dt_refer": [
        None,
        "",
        "2021-02-30",
        "2021-1-01",
        "2021-12-31\n",
        "0000-01-01",
        "٢٠٢١-12-31",
    ],
    "dt_fim_exerc": [None, "", "31/12/2020", " 2020-12-31"],
    "versao": [None, "0", "01", "1.0", "1234567890", "1\n"],
    "cd_conta": [None, "", "1.", ".1", "1..01", "1.a", "1.01\n"],
    "vl_conta": [
        "1,5",
        "1e3",
        "+1",
        "1.",
        ".5",
        "NaN",
        "\t1",
        "1" * 16,
        "0." + "1" * 11,
    ],
    "denom_cia": [None, "OUTRO NOME"],
    "grupo_dfp": [
        None,
        "Avulso",
        " balanço patrimonial",
        "Fluxo de Caixa e Valor Adicionado",
    ],
    "escala_moeda": [None, " mil ", "MILHÃO"],
    "ordem_exerc": [None, "ULTIMO"],
    "st_conta_fixa": [None],
    "table": ANNUAL_TABLES,
}
EQUITY_COLUMNS = [
    "Patrimônio Líquido Consolidado",
    "PATRIMONIO\nLIQUIDO CONSOLIDADO",
    "Capital",
    None,
]


def write_edge_case_filings(output_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    return write_tables(
        output_dir,
        generate_registry(rng),
        generate_statement_lines(rng),
        generate_landed_files(),
        generate_log_events(),
    )


def generate_registry(rng: random.Random) -> list[dict]:
    registry = [company(f"C{i}", setor_ativ=SECTORS[i % 8]) for i in range(12)]
    for _ in range(36):
        registry.append(
            company(
                rng.choice([None, "", "C0", "C1", "C3", "C6", "C20", "C21"]),
                setor_ativ=rng.choice(
                    [*SECTORS, "Emp. Adm. Part. - Seguradoras", "Securitiz"]
                ),
                sit=rng.choice(["ATIVO"] * 5 + ["ativo", None]),
                tp_merc=rng.choice(["BOLSA"] * 5 + ["BOLSA ", None]),
                uf=rng.choice(["SP", "RJ", None]),
                controle_acionario=rng.choice(["PRIVADO", None]),
            )
        )
    return registry


def generate_statement_lines(rng: random.Random, companies: int = 13) -> list[dict]:
    lines = []
    for i in range(companies):
        for date in rng.sample(DATES, rng.randint(2, 5)):
            for version in rng.sample(["1", "2", "9", "10"], rng.randint(1, 3)):
                filing = {"cnpj_cia": f"C{i}", "dt_refer": date, "versao": version}
                lines += _generate_filing_lines(rng, filing)
    # Random cash flows are rarely within 1% of the change in cash, so add that case explicitly.
    within_tolerance = {"6.01": "1005.005", "6.01.01": 5, "6.05": 1000, "6.05.02": None}
    lines += [
        make_raw_line(code, amount, cnpj_cia="C0")
        for code, amount in within_tolerance.items()
    ]
    rng.shuffle(lines)
    return lines


def _generate_filing_lines(rng: random.Random, filing: dict) -> list[dict]:
    roots = rng.sample("1234567", rng.choice([4, 6, 7, 7]))
    zeroed_root = rng.choice("1234567-------")
    currency_scale = rng.choice(["MIL", "UNIDADE", "UNIDADE"])
    loaded_at = f"{rng.choice(['2024-01-01', '2025-05-15'])} 00:00:00.000000"
    lines = []
    for code in CODES:
        if code[0] not in roots or rng.random() < 0.15:
            continue
        row = make_raw_line(
            code, "0" if code[0] == zeroed_root else rng.choice(AMOUNTS), **filing
        ) | {
            "escala_moeda": currency_scale,
            "ds_conta": rng.choice(LABELS) if rng.random() < 0.15 else f"Conta {code}",
            "st_conta_fixa": rng.choice("SSN"),
            "coluna_df": rng.choice(EQUITY_COLUMNS),
            "metadata_data_carga": loaded_at,
        }
        if rng.random() < 0.15:
            column = rng.choice([*INVALID_VALUES])
            row[column] = rng.choice(INVALID_VALUES[column])
        if rng.random() < 0.02:
            row["grupo_dfp"] = rng.choice(USUAL_TITLES)
        lines += [row] * rng.choice([1] * 12 + [2, 3])
        if rng.random() < 0.05:
            reloaded_at = "2026-01-01 00:00:00.000000"
            lines.append(
                row
                | {"vl_conta": rng.choice(AMOUNTS), "metadata_data_carga": reloaded_at}
            )
        if rng.random() < 0.4:
            prior_period = {
                "ordem_exerc": "PENÚLTIMO",
                "dt_fim_exerc": rng.choice(DATES),
            }
            lines.append(row | prior_period | {"vl_conta": rng.choice(AMOUNTS)})
    return lines


def to_csv(records: list[dict], columns: list[str]) -> str:
    """Serialize records as semicolon-delimited CSV with an uppercase header."""

    def format_field(value: str | None) -> str:
        text = (value or "").encode("cp1252", "replace").decode("cp1252")
        return (
            '"' + text.replace('"', '""') + '"' if set(text) & set(';"\r\n') else text
        )

    body = [
        ";".join(format_field(record.get(name)) for name in columns)
        for record in records
    ]
    return "\r\n".join([";".join(columns).upper(), *body, ""])


def build_statement_csvs(lines: list[dict], dataset: str, year: int) -> dict[str, str]:
    """Return one CSV per non-empty statement table, keyed by archive member name."""
    columns = [
        name
        for name in lines[0]
        if name != "table" and not name.startswith("metadata_")
    ]
    tables = sorted({row["table"] for row in lines})
    return {
        f"{dataset}{table[3:]}_{year}.csv": to_csv(
            filter_by_table(lines, table), columns
        )
        for table in tables
    }


def build_registry_csv(companies: list[dict]) -> str:
    return to_csv(
        companies, ["setor_ativ", "cnpj_cia", "sit", "tp_merc", "sit_emissor"]
    )


def generate_landed_files() -> list[dict]:
    rng = random.Random(2)
    lines = [
        row
        for row in generate_statement_lines(rng, companies=4)
        if not row["table"].endswith("dva_con")
    ]
    edge_case_members = {
        "Extra_2021.csv": (
            'A;B;C\n1;2;3;4\n001;x – y;€\n\n5;6\r\n7;8;9;\n"a;""b""\r\nc";;nan\n""\n '
        ),
        "extra.csv_2021.csv": '\r\n\nb;"NEW.col";a; `c`\n5" pipe;"";a\rb;""""',
        "dfp/../up_2021.csv": "X\n1\n",
        "only_header.csv": "A;B",
        "blank.csv": "\n\r\n",
        "undefined.csv": b"A\n\x81\n",
        "SKIPPED.CSV": "A\n1\n",
    }
    uncompressed_zip = build_zip({"a.csv": "A\nchecksum\n"}, zipfile.ZIP_STORED)
    registry = [company(f"C{i}") for i in range(4)]
    updated_registry = [
        *registry[1:],
        company("C0", setor_ativ="Bancos"),
        company("C9"),
        company(None),
    ]
    files = [
        ("cad_cia_aberta.csv", build_registry_csv(registry), "north", 9),
        ("cad_cia_aberta.csv", build_registry_csv(registry[:2] * 2), "north", 1),
        ("cad_cia_aberta.csv", b"CNPJ_CIA\n\x9d", "north", 2),
        ("cad_cia_aberta.csv", build_registry_csv(updated_registry), "north", 3),
        ("cad_cia_aberta.csv", "CNPJ_CIA;EXTRA\n", "north", 3),
        ("cad_cia_aberta.csv", b"", "south", 0),
        ("CAD_CIA_ABERTA.CSV", build_registry_csv(registry), "stray", 0),
        (
            "dfp_cia_aberta_2020.zip",
            build_statement_csvs(lines, "dfp", 2020),
            "north",
            5,
        ),
        ("dfp_cia_aberta_2020.zip", {"old.csv": "A\n1\n"}, "north", 4),
        (
            "itr_cia_aberta_2020.zip",
            build_statement_csvs(lines, "itr", 2020),
            "south",
            0,
        ),
        ("dfp_cia_aberta_2021.zip", edge_case_members, "north", 0),
        ("dfp_cia_aberta_2010.zip", {"extra.csv": "C;A\n3;1\n"}, "south", 0),
        ("dfp_cia_aberta_2009.zip", {"early.csv": "A\n1\n"}, "south", 0),
        ("fre_cia_aberta_2010.zip", {"capital.csv": "A\n1\n"}, "south", 0),
        ("fre_cia_aberta_2010.zip", b"", "south", 0),
        ("fre_cia_aberta_2011.zip", uncompressed_zip[:-9], "south", 0),
        (
            "fre_cia_aberta_2012.zip",
            uncompressed_zip.replace(b"checksum", b"CHECKSUM"),
            "south",
            0,
        ),
        ("fre_cia_aberta_2025.zip", {"readme.txt": "nothing"}, "south", 0),
    ]
    return [
        make_landed_file(file_id, *file) for file_id, file in enumerate(files, start=1)
    ]


def generate_log_events() -> list[dict]:
    midnight = datetime(2025, 1, 2)
    microsecond = timedelta(microseconds=1)
    events = [
        ("north/cad_cia_aberta.csv", "SUCCESS", FINISHED_MESSAGE, datetime(2024, 1, 5)),
        (
            "south/dfp_cia_aberta_2010.zip",
            "SUCCESS",
            f"{FINISHED_MESSAGE}!",
            datetime(2024, 1, 1),
        ),
        (
            "south/dfp_cia_aberta_2010.zip",
            "ERROR",
            "Later trouble",
            datetime(2024, 1, 2),
        ),
        ("north/dfp_cia_aberta_2020.zip", "SUCCESS", None, midnight - microsecond),
        (
            "north/dfp_cia_aberta_2020.zip",
            "SUCCESS",
            FINISHED_MESSAGE.lower(),
            midnight,
        ),
        ("north/dfp_cia_aberta_2021.zip", "success", FINISHED_MESSAGE, midnight),
        ("Notes.csv", "WARNING", "New columns", midnight),
    ]
    columns = ["arquivo_origem", "nivel_log", "mensagem", "data_execucao"]
    return [
        dict(
            zip(columns, event),
            log_id=log_id,
            schema_drift_detectado=event[1] == "WARNING" or None,
        )
        for log_id, event in enumerate(events * 2)
    ]
