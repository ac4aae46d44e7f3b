"""Small tables of edge-case rows. All names, posts and corrupt files are synthetic test data."""

import io
import json
import random
import zipfile
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from examlake.plans.school.data import AREAS, COLUMN_TYPES, QUESTIONS, TESTED_AREAS
from tests.support import TABLES, get_test_data_dir

NAN, INFINITY = float("nan"), float("inf")
# Start of a one-hour daylight saving gap in the test session's time zone.
START = datetime(2018, 11, 4)
START_MS = 1_541_289_600_000
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  ",
    "a",
    "Z",
    'say "hi", twice',
    "two\nlines",
    "cr\r\nlf",
    "\\",
    "#",
]


def write_tables(output_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write every table as Parquet. Tables without rows are written empty and missing columns are null."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for table in TABLES:
        schema = pq.read_schema(f"{get_test_data_dir('sf0.001')}/{table}.parquet")
        arrow_table = pa.Table.from_pylist(rows_by_table.get(table, []), schema)
        pq.write_table(arrow_table, output_dir / f"{table}.parquet")
    return str(output_dir)


def generate_edge_case_rows(seed: int = 7) -> dict[str, list[dict]]:
    builders = {
        "candidates": candidates,
        "candidate_files": candidate_files,
        "score_revisions": score_revisions,
        "type_catalog": lambda _: type_catalog(),
        "codebook": codebook,
        "students": students,
        "student_archives": student_archives,
        "passengers": passengers,
        "passenger_files": passenger_files,
        "feed_messages": feed_messages,
        "booklet_questions": booklet_questions,
    }
    return {table: build(random.Random(seed)) for table, build in builders.items()}


def candidates(draw: random.Random) -> list[dict]:
    answer_keys = [
        "ABCDE" * 9,
        "EDXBA" * 9,
        "ABCDE" * 24,
        "XX",
        "",
        "C",
        "Aé😀Bc",
        None,
    ]

    def generate_answers(answer_key: str | None) -> str | None:
        shifted = (answer_key or "").translate(str.maketrans("ABCDE", "BCDEA"))
        base = draw.choice([answer_key or "", shifted, shifted])
        noise_rate = draw.choice([0, 0.3, 0.5])
        answers = "".join(
            draw.choice("ABCDE.*a ") if draw.random() < noise_rate else c for c in base
        )
        return draw.choice([answers] * 6 + [answers[:20], answers + "AAAAA", "", None])

    def generate_score() -> float | None:
        edge_cases = [None, NAN, INFINITY, -3.0, 0.0, 1000.0, 1000.1, 9999.9, 0.1, 0.1]
        return (
            draw.choice(edge_cases)
            if draw.random() < 0.15
            else draw.randrange(4000, 4100) / 10
        )

    rows = []
    for _ in range(900):
        row = {
            name: draw.choice([None, -3, 0, 1, 1, 2, 4, 13, 99])
            for name in COLUMN_TYPES
        }
        row |= {
            question: draw.choice(["A", "B", "b", "A ", "", "N/A", None])
            for question in QUESTIONS
        }
        row |= {f"nu_nota_{area}": generate_score() for area in AREAS}
        attendance = draw.choice([0, 1, 1, 1])
        for area in TESTED_AREAS:
            answer_key = draw.choice(answer_keys + answer_keys[:1] * 4)
            row[f"tx_gabarito_{area}"], row[f"tx_respostas_{area}"] = (
                answer_key,
                generate_answers(answer_key),
            )
            row[f"tp_presenca_{area}"] = draw.choice([attendance] * 12 + [None, 0, 2])
        row |= {
            "nu_inscricao": draw.choice([1, 2**62, *draw.sample(range(-5, 600), 8)]),
            "nu_ano": draw.choice([None, -3, 2016, 2018, 2018, 2019, 2019, 2019, 2019]),
            "co_municipio_residencia": draw.choice(
                [None, 0, 7, 7, 7, draw.randrange(50)]
            ),
            "no_municipio_residencia": draw.choice(
                [*EDGE_CASE_TEXTS, "São João", "Straße" * 900]
            ),
            "sg_uf_residencia": draw.choice(
                ["MG"] * 6 + ["mg", "MG ", "SP", "", "N/A", None]
            ),
            "tp_sexo": draw.choice(["F", "F", "F", "M", "M", None]),
            "tp_cor_raca": draw.choice([1, 1, 1, None, 99]),
            "co_escola": draw.choice([None, 1, 1, 2, 3, draw.randrange(30)]),
        }
        rows.append(row)
    constant_score_row = {
        "nu_ano": 2021,
        "co_escola": 5,
        **{f"nu_nota_{area}": 0.1 for area in AREAS},
    }
    return [
        *rows,
        *rows[:40],
        *[rows[3]] * 200,
        *({**row, "q004": "changed"} for row in rows[40:50]),
        {"nu_inscricao": 700},
        {"nu_inscricao": 701, "nu_ano": 2020, "q001": "A", "sg_uf_residencia": "MG"},
        {"nu_inscricao": 701, "nu_ano": 2020, "q002": "A", "sg_uf_residencia": "MG"},
        *({"nu_inscricao": 710 + i, **constant_score_row} for i in range(7)),
    ]


def booklet_questions(draw: random.Random) -> list[dict]:
    """Generate rows with out-of-range positions, gaps, superseded entries, a duplicate question and an unused booklet."""
    booklets = [(area, "ABCDE" * 9, 2018) for area in TESTED_AREAS]
    booklets += [
        (area, answer_key, 2019)
        for area in ("cn", "mt")
        for answer_key in ("EDXBA" * 9, "ABCDE" * 24)
    ]
    booklets += [
        ("ch", "Aé😀Bc", 2019),
        ("ch", "C", 2017),
        ("lc", "AB" * 20, 2019),
        ("lc", "XX", 2018),
    ]
    rows = []
    for area, answer_key, year in booklets:
        question_ids = [-2, -1, *draw.sample(range(44), 44), 7, 99]
        for position, question_id in enumerate(question_ids, -1):
            entry = {"area": area, "answer_key": answer_key, "item_position": position}
            if draw.random() < 0.95:
                rows.append({**entry, "nu_ano": year, "question_id": question_id})
            if draw.random() < 0.1:
                rows.insert(
                    0, {**entry, "nu_ano": 1999, "question_id": draw.randrange(44)}
                )
    return [{"entry_id": entry_id, **row} for entry_id, row in enumerate(rows)][::-1]


def candidate_files(draw: random.Random) -> list[dict]:
    raw_numbers = [
        "17",
        " 18 ",
        "-0",
        "007",
        "",
        "",
        "17.5",
        "+5",
        "1e3",
        "NaN",
        "5.",
        ".5",
        "1,5",
        " ",
    ]
    raw_numbers += ["2147483648", "9223372036854775808", "\t7", "-", "²"]
    values_by_column = {
        "NU_INSCRICAO": [*map(str, range(590, 610)), "", "x"],
        "NU_ANO": ["2019", "2019", "2018", " 2017", "-3", "", "20x9"],
        "NU_IDADE": ["21"] * 30 + raw_numbers,
        "CO_ESCOLA": ["1", "2147483648", ""],
        "NU_NOTA_MT": ["512.5"] * 30
        + [number for number in raw_numbers if number != "-0"],
        "SG_UF_RESIDENCIA": ["MG", "mg", "MG ", "", '"MG"', "N/A"],
        "NO_MUNICIPIO_RESIDENCIA": [
            "São João",
            "Straße",
            "ÿµ",
            " ",
            "a\rb",
            "x\x85y",
            "é" * 9000,
        ],
        "IN_TEMPO_ADICIONAL": ["0", "1"],
        "TP_ENSINO": ["1", "2.5"],
        "nu_ano": [""],
    }

    def build_csv(
        columns: list[str], n_lines: int, line_end: str, trailing_newline: bool = True
    ) -> bytes:
        header = ";".join(columns)
        lines = [
            ";".join(draw.choice(values_by_column[name]) for name in columns)
            for _ in range(n_lines)
        ]
        lines += [*lines[:3], "", header, "1;2019", f"{header};", " "]
        draw.shuffle(lines)
        return (line_end.join([header, *lines]) + line_end * trailing_newline).encode(
            "latin-1"
        )

    columns = list(values_by_column)
    duplicate_content = build_csv(columns, 60, "\n")
    files = [
        ("MICRODADOS_a.csv", duplicate_content),
        ("MICRODADOS_a.csv", duplicate_content),
        ("MICRODADOS_b.csv", build_csv(columns[::-1], 60, "\r\n")),
        ("MICRODADOS_b.csv", build_csv(columns, 5, "\n")),
        (
            "MICRODADOS.csv",
            build_csv(["NU_ANO", "NU_INSCRICAO", "NU_ANO"], 4100, "\r\n", False),
        ),
        ("MICRODADOS/../50% [é]*.csv", build_csv(columns[2:], 10, "\n")),
        ("MICRODADOS_one_column.csv", build_csv(["NU_ANO"], 10, "\n")),
        ("MICRODADOS_empty.csv", b""),
        ("MICRODADOS_empty.csv", duplicate_content),
        ("MICRODADOS_header.csv", b"NU_ANO;ONLY_HERE;"),
        ("MICRODADOS_no_header.csv", b"\nNU_ANO\n2019\n"),
        ("microdados_c.csv", duplicate_content),
        ("MICRODADOS_c.csv.bak", duplicate_content),
        ("_MICRODADOS_c.csv", duplicate_content),
    ]
    return [
        {
            "file_id": 100 - index,
            "file_name": name,
            "landed_at": START + timedelta(minutes=30 * (index % 4)),
            "file_bytes": data,
        }
        for index, (name, data) in enumerate(files)
    ]


def score_revisions(draw: random.Random) -> list[dict]:
    rows = [
        {
            "revision_id": revision_id,
            "nu_inscricao": draw.choice([1, 9999, draw.randrange(60)]),
            "area": draw.choice([*AREAS, "mt", "mt", "MT", ""]),
            "kind": draw.choice(["set", "set", "set", "void", "Set", "note"]),
            "nu_nota": draw.choice(
                [None, NAN, -1.0, 0.0, 1000.0, 1000.5, 640.0, 512.5]
            ),
            "revised_at": START + timedelta(minutes=draw.randrange(90)),
            "received_at": START + timedelta(days=draw.randrange(20)),
        }
        for revision_id in draw.sample(range(5000), 500)
    ]
    return rows + rows[:50]


def type_catalog() -> list[dict]:
    declared_types = {
        "NU_INSCRICAO": "Long",
        "NU_ANO": "Long",
        "NU_IDADE": "Long",
        "NU_NOTA_MT": "Double",
        "IN_TEMPO_ADICIONAL": "Long",
        "SG_UF_RESIDENCIA": "String",
        "NO_MUNICIPIO_RESIDENCIA": "Texto",
        "NÃO.ENTREGUE": "Long",
        "it's absent": "String",
    }
    return [
        {"coluna": column, "tipo": data_type}
        for column, data_type in declared_types.items()
    ]


def codebook(draw: random.Random) -> list[dict]:
    return [
        {
            "entry_id": entry_id,
            "nu_ano": draw.choice([-3, 2018, 2019]),
            "coluna": draw.choice([*map(str.upper, QUESTIONS), "q001"]),
            "codigo": draw.choice(["A", "B", ""]),
            "rotulo": draw.choice([f"Rótulo {entry_id}", ""]),
        }
        for entry_id in draw.sample(range(1000), 70)
    ]


_STUDENT_SCORES = [
    "",
    "NA",
    "NaN",
    "0",
    "0,0",
    "-1",
    " 70 ",
    "48.5",
    "4,5,1",
    ",",
    "5,",
    "1e2",
    "0,1",
]


def students(draw: random.Random) -> list[dict]:
    def generate_score() -> str | None:
        valid_score = f"{draw.randrange(20, 90)},{draw.randrange(10)}"
        return (
            draw.choice([None, "7\n", *_STUDENT_SCORES])
            if draw.random() < 0.25
            else valid_score
        )

    return [
        {
            "row_id": row_id,
            "nu_ano": draw.choice([None, 2017, 2018, 2019]),
            "co_curso": draw.choice([None, 1, 2, 3, draw.randrange(40)]),
            "co_grupo": draw.choice([None, 1, 1, 1, 2, draw.randrange(60)]),
            "tp_sexo": draw.choice(["F", "M", "N", "", None]),
            "nu_idade": draw.choice([None, -1, 20, 21, 39, 40, 999, *range(22, 38)]),
            **{name: generate_score() for name in ("nt_ger", "nt_fg", "nt_ce")},
            **{
                f"qe_i0{number}": draw.choice([*"ABCDEF" * 2, *EDGE_CASE_TEXTS])
                for number in (1, 2, 4, 5, 8)
            },
        }
        for row_id in draw.sample(range(-10, 5000), 700)
    ]


def build_zip_archive(
    members: dict[str, bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for path, data in members.items():
            archive.writestr(path, data)
    return buffer.getvalue()


def student_archives(draw: random.Random) -> list[dict]:
    answer_codes = [
        "A",
        '"B"',
        "F",
        '" "',
        " ",
        '""',
        "",
        "NA",
        '"NA"',
        '"x;y"',
        '"q""q"',
        "é",
        "a",
    ]
    values_by_column = {
        "CO_CURSO": ["1", "3000000000"],
        "CO_GRUPO": ["1", "2", "NA", '"3"'],
        "TP_SEXO": ["F", '"M"', ""],
        "NU_IDADE": ["20", "21", "25", "30", "39", "40", "22.0", "NA"],
        "NT_GER": ["51,9"] * 12 + ['"33,3"', *_STUDENT_SCORES],
        "NT_FG": _STUDENT_SCORES,
        "QE_I01": answer_codes,
        "QE_I02": answer_codes,
        "QE_I03": answer_codes,
    }

    def build_csv(quote: str = "", line_end: str = "\n") -> bytes:
        columns = draw.sample(list(values_by_column), len(values_by_column))
        lines = [
            ";".join(draw.choice(values_by_column[name]) for name in columns)
            for _ in range(50)
        ]
        header = ";".join(f"{quote}{name}{quote}" for name in columns)
        return line_end.join([header, "", "1;2", lines[0] + ";", *lines]).encode()

    valid_zip = build_zip_archive(
        {"e/": b"", "e/3.DADOS/a.txt": build_csv('"'), "e/1.LEIA/x.txt": build_csv()}
    )
    uncompressed_zip = build_zip_archive(
        {"e/3.DADOS/a.txt": build_csv(), "e/manual.txt": b"sound text\n"},
        zipfile.ZIP_STORED,
    )
    archives = [
        valid_zip,
        valid_zip,
        uncompressed_zip,
        uncompressed_zip.replace(b"sound text", b"wrong text"),
        valid_zip[: len(valid_zip) // 2],
        build_zip_archive(
            {
                "e/3.DADOS/_a.txt": build_csv(line_end="\r\n"),
                "f/3.DADOS/sub/_a.txt": build_csv(),
            }
        ),
        build_zip_archive(
            {"../../3.DADOS/up: 5%.txt": build_csv(), "e/3.DADOS/empty.txt": b""}
        ),
        build_zip_archive(
            {
                "3.DADOS/top.txt": build_csv(),
                "e/3.DADOS/a.TXT": build_csv(),
                "e": b"\n\n",
            }
        ),
        build_zip_archive({}),
        b"<html>not found</html>",
        b"",
        None,
    ]
    return [
        {
            "archive_id": index,
            "source_url": f"https://host.example/{index % 9}.zip",
            "zip_bytes": data,
        }
        for index, data in enumerate(archives)
    ]


def passengers(draw: random.Random) -> list[dict]:
    rows = [
        {
            "passenger_id": passenger_id,
            "survived": draw.choice([0, 1, None, 7]),
            "pclass": draw.choice([1, 2, 3, None]),
            "full_name": draw.choice([*EDGE_CASE_TEXTS, 'Névoa, Ms. "Bia"']),
            "sex": draw.choice(["male", "female", "Male", "male ", "", None]),
            "age": draw.choice([None, NAN, 0.0, 0.42, 28.5, 40.0, 400.0]),
            "sibsp": draw.choice([None, -1, 0, 2**31 - 1]),
            "parch": draw.choice([None, 0, 1]),
            "fare": draw.choice([None, NAN, INFINITY, -INFINITY, -5.0, 0.0, 7.25]),
            "cabin": draw.choice([None, None, "B5"]),
            "embarked": draw.choice([None, "K", "V"]),
        }
        for passenger_id in draw.sample(range(1000), 300)
    ]
    return [
        *rows,
        {"passenger_id": -1, "sex": "unlisted", "age": NAN},
        {"passenger_id": -2},
    ]


def passenger_files(_: random.Random) -> list[dict]:
    header = "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"
    lines = [
        '1,0,3,"Névoa, Mr. Ivo ""Vô""",male,22,1,0,A/5 21,7.25,,K',
        '1,0,3,"Névoa, Mr. Ivo ""Vô""",male,22,1,0,A/5 21,7.25,,K',
        '2,1,1,"' + 'long, ""name"" ' * 3000 + '",female, 38.5 ,1,0,PC 17,71.28,C85,V',
        '3,NA,N/A,"",Male,NaN,,,"NA", 0 ,N/A,',
        '4,1,1," spaced ",male ,1e2,1.0,+1,\\,7.,"B1,B2", ',
        '5,1,1,"😀",,"400",0,0,#7,-0.5,"""",K',
        "#6,1,1,plain,female,unknown,0,0,x,1,,K",
        '7,1,1,"short, line",male,30',
        '8,1,1,"long",male,30,0,0,x,1,,K,',
        "",
        header,
        ",,,,,,,,,,,",
    ]
    csv_texts = [
        "\n".join([header, *lines]),
        "\r\n".join([header, *lines, ""]),
        'Age,"Sex",Extra,Age\n9,female,x,99\n',
        header,
        "",
        None,
    ]
    return [
        {
            "file_id": index,
            "source_url": f"https://host.example/{index % 4}",
            "csv_text": text,
        }
        for index, text in enumerate(csv_texts)
    ]


def post(
    post_id: int,
    text: str = "Pixar",
    *,
    minute: float = 0,
    author: int = 1,
    **overrides,
) -> str:
    """Build the JSON payload of a post created ``minute`` minutes after ``START_MS``."""
    fields = {
        "id": post_id,
        "text": text,
        "timestamp_ms": str(START_MS + round(minute * 60_000)),
        "user": {
            "id": author,
            "screen_name": f"name{post_id}",
            "followers_count": post_id,
        },
    }
    return json.dumps(fields | overrides)


def hashtags(*tags) -> dict:
    return {"hashtags": [{"text": tag} for tag in tags]}


EDGE_CASE_PAYLOADS = [
    *(
        None,
        "",
        " \t\r\n",
        "\x0c",
        "420",
        " 503\n",
        "042",
        "4200",
        "null",
        "true",
        '"text"',
        "[]",
    ),
    *(
        "{}",
        ' {"id":1,"text":"Pixar"}\r\n',
        '{\n"id": 2,\n"text": "\\u0050ixar"\n}',
        "<html>",
    ),
    *(
        '{"id":3,"text":"Pixar"} junk',
        '{"id":3,"text":"Pixar"}{}',
        '{"id":3,"text":"Pixar"},1',
    ),
    *(
        '{"id":3,"text":"Pixar"}]',
        '{"id":3,"text":"Pixar",}',
        "{'id':3}",
        '{"id":3,"text":"Pix',
    ),
    *(
        '{"id":NaN}',
        '{"id":03}',
        '{"id":3,"text":"raw\nbreak"}',
        '[{"id":3,"text":"Pixar"}]',
    ),
    *(
        '{"id":"4","text":"Pixar"}',
        '{"id":4.0,"text":"Pixar"}',
        '{"id":4e0,"text":"Pixar"}',
    ),
    *(
        '{"ID":4,"Text":"Pixar"}',
        '{"id":4,"text":null}',
        '{"id":4,"text":7}',
        "1,2",
        "[1]]",
    ),
    '{"id":9223372036854775807,"text":"Pixar"}',
    '{"id":-9223372036854775808,"text":""}',
    '{"id":9223372036854775808,"text":"Pixar"}',
    '{"delete":{"status":{"id":"5"}}}',
    '{"delete":[1],"limit":{"track":3}}',
    '{"limit":{"track":1.5}}',
    '{"a.b":1,"a":{"b":-2.5e-3,"":[[],[[null,true]],{"k1\\"":"v\\": 1"}]},"\\u0063 2":"x","":0}',
    '{"deep":' * 40 + "1" + "}" * 40,
    post(6, delete={"status": {"id": 1}}),
    post(7, timestamp_ms=START_MS, user=None, lang=5, in_reply_to_status_id="6"),
    post(
        8, timestamp_ms="154128960000", user={"id": "1"}, entities={"hashtags": "none"}
    ),
    post(
        9,
        timestamp_ms=f"{START_MS}\n",
        entities={"hashtags": [1, None, {"text": 2}, {"text": "x"}]},
    ),
    post(10, timestamp_ms="0000000000000", user={"id": 3}, entities=hashtags("early")),
    post(11, "word " * 20_000 + "StarWars"),
]


def feed_messages(draw: random.Random) -> list[dict]:
    texts = [
        "#PIXAR!",
        "pixarish",
        "_Pixar",
        "éPixar",
        "Pixar٣",
        "𝐀Pixar",
        "Pixar𝐀",
        "😀Pixar😀",
    ]
    texts += [
        "Disney+",
        "Disney+x",
        "Disney++",
        "Disneyy",
        "ſtarWars",
        "RT starwars\nAvengers",
        "é",
    ]
    tags = ["Ação", "AÇÃO", "b", "B ", "", "z", "😀", "ｚ", "k"]
    payloads = list(EDGE_CASE_PAYLOADS)
    for _ in range(500):
        payloads.append(
            post(
                draw.randrange(100, 400),
                f"{draw.choice(texts)} {draw.choice(['sea salt', 'sea wind', 'red ink', ''])}".strip(),
                minute=draw.choice([30, 30, 30.001]) * draw.randrange(-20, 120),
                author=draw.choice([1, 1, 2, draw.randrange(30)]),
                in_reply_to_status_id=draw.choice(
                    [None, 100, draw.randrange(100, 450)]
                ),
                retweeted_status={
                    "id": 1,
                    "user": {"id": draw.choice([None, 2, draw.randrange(40)])},
                },
                entities=hashtags(*draw.choices(tags, k=draw.randrange(4))),
            )
        )
    payloads += [
        post(1000 + i, minute=60 * i, in_reply_to_status_id=999 + i) for i in range(40)
    ]
    payloads += [
        post(2000 + i, in_reply_to_status_id=2000 + (i + 1) % 3) for i in range(5)
    ]
    payloads += [post(3000, in_reply_to_status_id=3000), *payloads[60:120]]
    payloads += [json.dumps({"delete": {"status": {"id": i}}}) for i in range(380, 420)]
    draw.shuffle(payloads)
    gap_seconds = [0, 1, 599, 600, 600.000001, 601, 86_400 * 3]
    received_at, rows = START, []
    for message_seq, payload in zip(
        draw.sample(range(10_000), len(payloads)), payloads
    ):
        rows.append(
            {"message_seq": message_seq, "received_at": received_at, "payload": payload}
        )
        received_at += timedelta(seconds=draw.choice(gap_seconds))
    return rows
