"""Synthetic weather data, files and feeds for the tests, with deliberate edge cases."""

import io
import random
import zipfile
from datetime import date, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from squallcast.schema import FILE_HEADER_ALIASES, READINGS, TABLE_SCHEMAS

NAN, INF = float("nan"), float("inf")
START = datetime(2021, 1, 1)
HEADER = ",".join(FILE_HEADER_ALIASES)
INPUT_TABLES = [name for name in TABLE_SCHEMAS if name != "processed"]


def observation(seq: int, **overrides) -> dict:
    """Build a valid, zero-precipitation row for station 1 on day ``seq``, then apply ``overrides``."""
    time = START + timedelta(days=seq - 1)
    readings = {
        "temp_min": 5.0,
        "temp_mean": 10.0,
        "temp_max": 15.0,
        "wind_max": 3.0,
        "precip": 0.0,
    }
    metadata = {"remark": "", "source_file": "a.csv", "received_at": time}
    return {
        "seq": seq,
        "station_id": 1,
        "obs_ts": str(time),
        **readings,
        **metadata,
        **overrides,
    }


def situation(situation_id: int, probability: float | None, **overrides) -> dict:
    """Build a situation for station 1 at hour ``situation_id`` with a probability and, by default, no readings."""
    time = START + timedelta(hours=situation_id)
    defaults = {
        "station_id": 1,
        "observed_at": time,
        "received_at": time,
        "probability": probability,
    }
    return {"situation_id": situation_id, **defaults, **overrides}


def random_weather(
    rng: random.Random, wet_share: float = 0.4, decimals: int = 1
) -> dict:
    mean = rng.gauss(10, 8)
    values = [
        mean - rng.uniform(0, 6),
        mean,
        mean + rng.uniform(-1, 6),
        rng.uniform(0, 20),
    ]
    values.append(rng.expovariate(0.2) if rng.random() < wet_share else 0.0)
    return {name: round(value, decimals) for name, value in zip(READINGS, values)}


def edge_case_tables() -> dict[str, list[dict]]:
    """Build all input tables with a different edge case per station. Station 1 is skewed, with almost half the rows."""
    rng, rows = random.Random(7), []

    def add_rows(
        station_id: int,
        times: list[datetime],
        wet_share: float = 0.4,
        decimals: int = 1,
        **overrides,
    ) -> None:
        for time in times:
            received_at = time + timedelta(days=rng.choice([0] * 12 + [40]))
            values = {
                **random_weather(rng, wet_share, decimals),
                "obs_ts": str(time),
                "received_at": received_at,
                **overrides,
            }
            rows.append(
                {**values, "station_id": station_id, "source_file": f"{time:%Y-%m}.csv"}
            )

    days = [START + timedelta(days=day) for day in range(400)]
    add_rows(1, [START + timedelta(hours=7 * step) for step in range(250)], decimals=3)
    add_rows(1, [START + timedelta(days=30)] * 200, wet_share=1.0, precip=0.3)
    add_rows(2, days[:31] + days[120:200])
    add_rows(3, days[200:290], wet_share=0.0, temp_mean=4.1)
    add_rows(4, days[300:], wet_share=0.97)
    add_rows(5, [datetime(1969, 12, 1, 12) + timedelta(days=day) for day in range(90)])
    edge_values = {
        "obs_ts": [
            None,
            "",
            "n/a",
            "2021-02-30",
            "2021-03",
            "2021-03-04 24:00:00",
            " 2021-02-03T04:05:06 ",
        ],
        "temp_min": [None, NAN, -50.0, -49.9],
        "temp_max": [INF, 60.0, 59.9],
        "wind_max": [None, -1.0, 999.9],
        "precip": [NAN, -INF, -0.1, -0.0],
        "remark": [None, None, None, 'a "b",\nc\\'],
    }
    for name, values in edge_values.items():
        for value in values * 3:
            rng.choice(rows)[name] = value
    for station_id, num_days in {6: 1, 7: 7, 8: 14, 9: 15}.items():
        add_rows(station_id, days[:num_days])
    rng.shuffle(rows)
    observations = [observation(seq, **row) for seq, row in enumerate(rows, 1)]

    def random_probability() -> float | None:
        edge_cases = [None, NAN, -1.0, 87.0, 0.0, 1.0, 0.3, 0.4, 0.6, 0.8, 0.35]
        return rng.choice([*edge_cases, *(rng.random() for _ in range(9))])

    def random_period() -> dict:
        bounds = [
            rng.choice([None, date(1970, 1, 20), *(day.date() for day in days[::15])])
            for _ in range(2)
        ]
        return dict(zip(["period_start", "period_end"], bounds))

    def random_station_id() -> int:
        return rng.choice([1] * 8 + [*range(2, 12)])

    feed = [
        situation(
            i,
            random_probability(),
            station_id=random_station_id(),
            observed_at=START + timedelta(hours=i // 9 - rng.choice([0, 0, 0, 5])),
            received_at=START + timedelta(hours=i // 4),
            wet_days=rng.choice([None, 0, 2, 3]),
            **{
                **random_weather(rng, 0.1),
                rng.choice(READINGS): rng.choice([None, NAN, INF, -999.0, 2.675]),
            },
        )
        for i in range(300)
    ]
    forecasts = [
        {"seq": row["seq"], "probability": random_probability()}
        for row in observations[50:]
    ]
    cases = [
        {
            "case_id": i,
            "station_id": random_station_id(),
            "split_name": rng.choice(["80/20", "70/30"]),
            "model_name": rng.choice(["a", "a", "a", "B", "é"]),
            "outcome": rng.choice([0, 0, 0, 1, 1, None, -1]),
            "probability": random_probability(),
        }
        for i in range(900)
    ]
    single_class = {
        "case_id": 0,
        "station_id": 12,
        "split_name": "x",
        "model_name": "x",
        "outcome": 0,
        "probability": 0.1,
    }
    return {
        "observations": observations,
        "stations": [
            {
                "station_id": 1,
                "district": "Ștei",
                "period_start": date(2021, 1, 20),
                "period_end": date(2021, 3, 1),
            },
            {
                "station_id": 2,
                "district": "ȘTEI",
                "precip_limit": NAN,
                "prob_limit": 80.0,
                "score_limit": 3,
            },
            {
                "station_id": 3,
                "precip_limit": 200.0,
                "prob_limit": 0.0,
                "period_start": date(2021, 8, 1),
            },
            {
                "station_id": 4,
                "score_limit": 11,
                "period_start": date(2022, 1, 1),
                "period_end": date(2021, 1, 1),
            },
            {"station_id": 8, "prob_limit": 0.1},
        ],
        "forecasts": forecasts + forecasts[:1] * 300,
        "situations": feed + feed[::7] + feed[:1] * 100,
        "alert_states": [
            {"station_id": i, "state_line": line}
            for i, line in enumerate(
                ["ORANGE|x", "RED|x|y", " RED|x", "red", "RED", "", None], 1
            )
        ],
        "backtests": [*cases, *cases[:40], single_class],
        "report_requests": [
            {"request_id": i, "station_id": random_station_id(), **random_period()}
            for i in range(200)
        ],
        "scenarios": [
            {"scenario_id": 1},
            {"scenario_id": 2, "precip": 90.0},
            {
                "scenario_id": 3,
                "temp_min": 18.0,
                "temp_max": 4.0,
                "wind_max": INF,
                "precip": NAN,
            },
        ],
    }


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name in INPUT_TABLES:
        schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def upload(
    file_id: int, file_name: str, content: str | bytes | None, station_id: int = 1
) -> dict:
    data = content.encode() if isinstance(content, str) else content
    metadata = {
        "station_id": station_id,
        "received_at": START + timedelta(hours=file_id),
    }
    return {"file_id": file_id, "file_name": file_name, "file_bytes": data, **metadata}


def csv_text(rows: list[dict], extra_columns: tuple[str, ...] = ()) -> str:
    columns = [*FILE_HEADER_ALIASES.values(), *extra_columns]
    lines = [
        ",".join("" if row.get(name) is None else str(row[name]) for name in columns)
        for row in rows
    ]
    return "\n".join([",".join([HEADER, *extra_columns]), *lines])


def workbook(rows: list[list], shared: bool = True, from_1904: bool = False) -> bytes:
    """Build an ``.xlsx`` file whose first sheet is stored after the second one.

    Each cell is a string, a number, None for an omitted cell, or a (cell type, inner XML) tuple.
    """
    strings, xml_rows = [], []
    for row_number, row in enumerate(rows, 1):
        cells = []
        for letter, value in zip("ABCDEFGHIJKL", row):
            if isinstance(value, str):
                strings.append(f"<t>{escape(value)}</t>")
                value = (
                    ("s", f"<v>{len(strings) - 1}</v>")
                    if shared
                    else ("inlineStr", f"<is>{strings[-1]}</is>")
                )
            if value is not None:
                cell_type, inner_xml = (
                    value if isinstance(value, tuple) else ("n", f"<v>{value}</v>")
                )
                cells.append(
                    f'<c r="{letter}{row_number}" t="{cell_type}">{inner_xml}</c>'
                )
        xml_rows.append(f'<row r="{row_number}">{"".join(cells)}</row>')

    def build_relationships(**targets: tuple[str, str]) -> str:
        items = (
            f'<Relationship Id="{id}" Type="x/{kind}" Target="{path}"/>'
            for id, (kind, path) in targets.items()
        )
        return f'<Relationships xmlns="urn:links">{"".join(items)}</Relationships>'

    parts = {
        "_rels/.rels": build_relationships(book=("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": (
            f'<workbook xmlns="urn:main" xmlns:r="urn:r"><workbookPr date1904="{int(from_1904)}"/>'
            '<sheets><sheet sheetId="2" r:id="data"/><sheet sheetId="1" r:id="notes"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": build_relationships(
            notes=("worksheet", "worksheets/sheet1.xml"),
            data=("worksheet", "/xl/worksheets/sheet2.xml"),
            text=("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": '<worksheet xmlns="urn:main"><sheetData/></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="urn:main"><sheetData>{"".join(xml_rows)}</sheetData></worksheet>',
        "xl/sharedStrings.xml": f'<sst xmlns="urn:main">{"".join(f"<si>{text}</si>" for text in strings)}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as package:
        for name, text in parts.items():
            package.writestr(name, text)
    return buffer.getvalue()
