"""Small input tables of edge-case rows. All data is synthetic, and many rows are deliberately malformed."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside.sources.tables import SCHEMAS
from tests.expected.data import folder

DAYS = [
    ("2021", "12", "22"),
    ("2021", "12", "27"),
    *(("2022", "01", day) for day in ("03", "05", "10", "17", "24", "31")),
]
INVALID_DAYS = [
    ("2022", "1", "5"),
    ("2022", "02", "30"),
    ("2022", "010", "5"),
    ("", "", ""),
]
NUMBERS = [
    *(
        "7",
        " 12 ",
        "+5",
        "-0",
        "007",
        "1.005",
        "-1.005",
        "-0.004",
        "5.0",
        "5.00",
        "2147483648",
        "9999999999.995",
    ),
    *(
        "5.",
        ".5",
        "1e3",
        "1,5",
        "\t3",
        "3\r",
        "٣",
        "NaN",
        "9" * 45,
        "0." + "4" * 60,
        "",
        "  ",
    ),
]
TIMES = [
    *(
        "2022-01-05",
        " 2020-02-29 ",
        "2021-02-29",
        "0000-01-01",
        "0001-01-01",
        "1582-10-10",
        "2022-1-5",
        "2022",
    ),
    *(
        "2022-03-27 02:30:00",
        "2022-01-05 24:00:00",
        "2022-01-05 23:59:60",
        "2022-01-05T10:00:00",
        "0999-12-31 23:59:59 ",
    ),
]
TEXTS = [
    "a",
    "A",
    "a ",
    "EUR",
    "EURO",
    "é😀ñ€x",
    "￿",
    "😀",
    '"q"',
    "\\N",
    "x" * 45,
    "",
    " ",
]
SQL_TOKENS = [
    *(
        "(",
        "(",
        ")",
        ")",
        ",",
        ",",
        " ",
        "\n",
        "\t",
        "\r\n",
        "\f",
        "`",
        "*",
        "s.*",
        "-",
        "1",
        "9x",
        "é",
        "😀",
    ),
    *(
        "a",
        "B",
        "c",
        "`a`",
        "`date`",
        "periodid",
        "PeriodId",
        " int",
        " decimal(10, 2)",
        "trim(",
        "encrypt(",
        "ENCRYPT(",
    ),
    *(
        "aes_encrypt(",
        " as ",
        " AS a",
        " comment ",
        " and ",
        " from ",
        "FROM\n",
        " join t1 ",
        " JOIN db.T2 ",
        " where ",
    ),
    *(
        " group \n by ",
        " union ",
        " limit ",
        " select ",
        " partition ",
        " stored as ",
        "orc",
        " audit_log ",
    ),
    *("';'", "'--'", "'a,  (b'", "' from '", "''", "'encrypt(a)'", "-- it's; (\n"),
]


def write_table(data_dir, name, rows, part=None):
    """Write rows as the Parquet table ``name``, or as one of its part files if ``part`` is given."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    path = data_dir / f"{name}.parquet"
    if part is not None:
        path.mkdir(exist_ok=True)
        path /= f"{part}.parquet"
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def _build_config_tables():
    field_names = ["Id", "periodid", "Amount", "at", "note"]
    columns = [
        ("ID", "BIGINT", None),
        ("PeriodId", "varchar(6)", True),
        ("amount", "decimal(5,2)", True),
        ("note", "varchar(3)", True),
    ]
    interface_lists = {
        "run": ["1", "1", "2", "3", "4", "5", "6", "7", "57010", "", None],
        "es": ["1", "2", " 3"],
        "pt": ["2", "8"],
        "no_copy": ["4", ""],
    }
    return {
        "interface_lists": [
            (interface, name)
            for name, interfaces in interface_lists.items()
            for interface in interfaces
        ],
        "raw_specs": [
            ("1", 1, "|", 1, field_names),
            ("1", 2, "\x01", 0, ["whole line"]),
            ("2", 1, "\\", 2, field_names),
            ("2", 2, "||", 2, field_names),
            ("2", 3, "😀", 2, ["a.b", "date"]),
            ("3", 1, "|", 1, ["id", "ID"]),
            ("3", 2, "|", 1, ["id", None]),
            ("4", 1, "|", 0, field_names),
            ("5", 1, "|", 1, field_names),
        ],
        "ods_specs": [
            (
                "1",
                1,
                1,
                [*columns, ("at", "timestamp", False)],
                "overwrite",
                None,
                None,
            ),
            (
                "1",
                2,
                1,
                [("amount", "decimal(12,9)", False), ("at", "date", True)],
                "append",
                "NOTE",
                "a",
            ),
            ("1", 3, 1, [("id", "int", False)], "overwrite", "note", None),
            ("1", 4, 2, [("whole line", "string", False)], "append", None, None),
            ("1", 5, 1, [("id", "decimal(5, 2)", False)], "overwrite", None, None),
            ("2", 1, 1, columns, "overwrite", None, None),
            ("2", 2, 3, [("date", "string", False)], "overwrite", None, None),
            ("2", 3, 3, [("a.b", "varchar(2)", True)], "overwrite", None, None),
            ("2", 4, 1, [None], "overwrite", None, None),
            ("2", 5, 1, [("absent", "int", False)], "append", None, None),
            ("3", 1, 1, columns, None, None, None),
            ("4", 1, 1, columns, "overwrite", None, None),
            ("5", 1, 1, columns, "overwrite", None, None),
        ],
        "catalog_partitions": [
            ("1", 1, "2022", "01", "10", folder("1", "2022", "01", "10")),
            ("1", 1, "2022", "1", "5", "DM/1/2022/1/5/"),
            ("2", 1, "2022", "01", "05", "DM/2/2022/01/05/"),
            ("3", 1, "2022", "01", "05", folder("3", "2022", "01", "05")),
        ],
    }


def _generate_landing_tables(choice, chance):
    files, lines, previous_lines = [], [], {}
    for file_id in range(1, 140):
        interface, day = choice(
            ["1", "1", "2", "2", "3", "4", "6", "57010", ""]
        ), choice(DAYS * 3 + INVALID_DAYS)
        delimiter = "\\" if interface == "2" else "|"
        header = choice(
            [
                ["id", "periodid", "AMOUNT", "at", "note"],
                ["note", "id", "periodid", "amount", "at"],
                ["id", "", "x"],
            ]
        )
        rows = (
            [
                choice(NUMBERS),
                "202201",
                choice(NUMBERS),
                choice(TIMES),
                choice(TEXTS),
                "more",
            ][: choice([5, 5, 5, 6, 2, 0])]
            for _ in range(6)
        )
        file_lines = [delimiter.join(row) for row in (header, *rows)][
            : choice([0, 1, 2, 7, 7])
        ]
        if interface == "57010":
            value_date = choice(["20220105", "20220230", "2022 105"])
            cents = choice(["9" * 11, "0" * 11, "1 " * 6])
            fixed_width_record = (
                f"T1{'':10}A😀{'':9}{value_date}{choice('+- ')}{cents} payee "
            )
            file_lines = [
                fixed_width_record[: choice([0, 20, 40, 80, 80])] for _ in file_lines
            ]
        elif chance(0.2):
            file_lines = previous_lines.get(interface, file_lines)
        previous_lines[interface] = file_lines
        file_name = choice(
            [
                f"F{interface}_ES_{''.join(day)}_1.csv",
                "F2_PT_20220105_.csv",
                "F1_es_20220105_1",
                "x y.csv",
            ]
        )
        landed_at = datetime(2022, 1, 10) + timedelta(
            minutes=15 * choice(range(40)), microseconds=choice([0, 0, 1])
        )
        files.append(
            (
                file_id,
                choice([""] * 9 + ["old/"]) + folder(interface, *day) + file_name,
                sum(len(text.encode()) + 1 for text in file_lines),
                landed_at,
            )
        )
        lines += [
            (file_id, line_no, interface, *day, text)
            for line_no, text in enumerate(file_lines, 1)
            if line_no < 3 or chance(0.97)
        ]
    return {"landed_files": files, "landed_lines": lines}


def _generate_feed_tables(choice):
    ids = [None, "", " ", "m", "M", *map(str, range(25))]
    accounts = [None, "", "a", "A", "a ", "b", "c", "z"]
    days = DAYS[:4] * 3 + INVALID_DAYS
    movements = [
        (
            choice(["1", "2", "4", ""]),
            "202201",
            choice(ids),
            choice(accounts),
            choice(TEXTS),
            choice([None, *TIMES]),
            choice([None, *NUMBERS]),
        )
        + (
            choice([None, *TEXTS]),
            choice(NUMBERS),
            choice(["BUY", "BUY", "test", "TEST", None]),
            choice(TEXTS),
            *choice(days),
        )
        for _ in range(260)
    ]
    movements += movements[:30] + [
        ("8", None, "m", "a", None, None, "1", None, None, "BUY", None, *DAYS[0])
    ]
    movements += [
        ("8", None, "m", "a", None, None, "2", None, None, "TEST", None, *DAYS[1])
    ]
    account_rows = [
        (
            choice(["1", "2", "4"]),
            None,
            choice(accounts[:-1]),
            choice([None, "x" * 18 + "a", "x" * 18 + "b"]),
            choice(["t", "t", None]),
        )
        + (
            choice(["ACTIVE"] * 4 + ["CLOSED", None]),
            choice(["5.0", "5.00", "5", "?", None]),
            choice(TIMES[:3]),
            *choice(DAYS[1:6]),
        )
        for _ in range(150)
    ]
    account_rows.append(("8", None, "only", None, None, None, None, None, *DAYS[0]))
    ods_rows = [
        (
            choice(["1", "2", "9"]),
            choice(ids),
            choice(accounts),
            None,
            choice([None, datetime(2022, 3, 27, 2, 30)]),
            choice([None, Decimal("7.00")]),
        )
        + (
            "EUR",
            None,
            "BUY",
            None,
            choice([None, "2022-01-01", ""]),
            choice(["LATEST", "HISTORIC", "latest"]),
            "".join(choice(DAYS[:4])),
            choice(["ES", ""]),
        )
        for _ in range(70)
    ]
    return {
        "et_movements": [(row_id, *row) for row_id, row in enumerate(movements)],
        "et_accounts": [(row_id, *row) for row_id, row in enumerate(account_rows)],
        "ods_movements": ods_rows + ods_rows[:10],
    }


def _generate_report_tables(choice):
    entries = [
        (
            entry_id,
            choice(range(6)),
            choice(["ODS", "ODS", "ET"]),
            choice(["1", "2"]),
            choice(["*", "20220105", "20220131", "202215"]),
        )
        + (
            choice(["INSERT 1", "INSERT 2"]),
            choice(["OK", "OK", "KO", "KO", "KO", "ok", None]),
            None,
            choice([None, "", "b", "￿", "😀"]),
        )
        + (
            choice([None, *(datetime(2022, 1, 10, hour) for hour in range(5))]),
            choice([None, "*", "007", "9" * 15, "9" * 16, "1\n", "٣"]),
        )
        for entry_id in range(300)
    ]
    return {"run_reports": entries + entries[::7]}


def _generate_script_tables(choice, chance):
    def generate_noise(max_tokens):
        return "".join(choice(SQL_TOKENS) for _ in range(choice(range(max_tokens + 1))))

    def generate_create():
        columns = ",".join(
            f"{choice(['a', 'B', '`c`', 'PeriodId', 'É', 'comment', 'date'])} {choice(['int', 'STRING'])}{generate_noise(1)}"
            for _ in range(4)
        )
        options = [
            "fields  terminated\nby ';'",
            "FIELDS TERMINATED BY'\\t'",
            "'skip.header.line.count' = '02'",
            "stored as orc",
            "",
        ]
        return f"CREATE TABLE t{choice(['_source', ''])}({columns}) {choice(options)} {choice(options)}{generate_noise(3)}"

    def generate_insert():
        expressions = [
            "a",
            "b as B",
            "`c`",
            "`date`",
            "encrypt(a)",
            "encrypt(a) as a",
            "Encrypt(trim(encrypt(`b`)) as c)",
        ]
        select_list = ",".join(
            choice(expressions) + generate_noise(choice([0, 0, 4]))
            for _ in range(choice([3, 4, 5]))
        )
        insert_mode = choice(["OVERWRITE TABLE", "INTO TABLE", "INTO"])
        partition = choice(["PARTITION (`date`)", ""])
        from_clause = choice(["from ", "from\n"]) + f"t{choice(range(70))}"
        where_clause = choice([" where a = 1 and `date` = 2 and ", " "])
        return f"INSERT {insert_mode} T{choice(range(70))} {partition} select {select_list} {from_clause}{where_clause}{generate_noise(6)}"

    files, mapping_rows = [], []
    for file_index in range(150):
        suffix = choice(["_ddl", "_ddl", "_ins", "_ins", "_ins_ddl", "_DDL"])
        generate_statement = generate_insert if suffix == "_ins" else generate_create
        body = ";".join(
            (
                generate_statement()
                if chance(0.85)
                else choice(["CREATE", "INSERT"]) + generate_noise(25)
            )
            for _ in range(choice(range(4)))
        )
        file_name = f"{choice(['a', 'B', '_', '.', 'é%41 +', '../', '😀', chr(0xFFFF), 'q;"'])}{file_index // 2}{suffix}.sql"
        files.append(
            (
                f"dir {file_index % 2}",
                file_name,
                choice([body] * 8 + [body[: len(body) // 2] + "' cut ", None]),
            )
        )
        for _ in range(choice([0, 1, 1, 1, 1, 2])):
            interface = choice([*map(str, range(24)), "..", "a/b", "", None])
            mapping_rows.append(
                (
                    len(mapping_rows) * 7 % 1009,
                    interface,
                    choice([files[-1][0]] * 12 + [" DIR 0", None]),
                    choice([file_name] * 20 + ["", None]),
                )
            )
    return {"script_files": files, "mapping_sheet": mapping_rows}


def generate_edge_case_tables(seed=0):
    rng = random.Random(seed)

    def chance(probability):
        return rng.random() < probability

    choice = rng.choice
    tables = (
        _build_config_tables()
        | _generate_landing_tables(choice, chance)
        | _generate_feed_tables(choice)
        | _generate_report_tables(choice)
        | _generate_script_tables(choice, chance)
    )
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def write_tables(data_dir, tables):
    for name, rows in tables.items():
        write_table(data_dir, name, rows)
    return str(data_dir)
