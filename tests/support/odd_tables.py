"""Small synthetic test tables with ties, nulls, skewed keys and malformed text."""

import math
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from foldsmith.datasets import abalone, category_files, lenses, wine

_EDGE_CASE_READINGS = (None, math.nan, math.inf, -math.inf, -99.0, -0.0, 0.0, 4000.0)
_NARROW_COLUMNS = {
    "quality",
    "grid_order",
    "outer_split",
    "inner_split",
    "actual",
    "predicted",
    "field_no",
    "code",
    "label",
}


def _generate_analyses(rng, count, first_id):
    """Generate skewed wine samples: a third are the same control wine, and about half share one winery."""
    control = {**dict.fromkeys(wine.FEATURES, 5.0), "quality": 6}
    rows = []
    for i in range(count):
        latent_quality = rng.gauss(0, 1)
        values = {name: round(5 + rng.gauss(0, 1), 1) for name in wine.FEATURES}
        values |= {
            name: round(5 + rng.gauss(latent_quality, 0.8), 1)
            for name in ("alcohol", "density")
        }
        values |= {
            "chlorides": float(round(5 + rng.gauss(-latent_quality, 1))),
            "sulphates": 0.1,
        }
        values["quality"] = (
            None if rng.random() < 0.04 else min(9, max(3, round(6 + latent_quality)))
        )
        while rng.random() < 0.25:
            values[rng.choice(wine.FEATURES)] = rng.choice(_EDGE_CASE_READINGS)
        winery_id = rng.choice([7] * 8 + [None, -1, 0, 2**40, 11, 12, 13, 1000 + i])
        if winery_id == 11:
            values["citric_acid"] = None
        if i % 3 == 0:
            values = control
        elif i % 10 == 1:
            values = {
                **control,
                "ph": round(4 + i / count, 3),
                "quality": rng.choice((5, 7)),
            }
        elif i % 17 == 2:
            values = {name: rows[-1][name] for name in control} | {
                "quality": rng.choice((4, 8, rows[-1]["quality"]))
            }
        measured_at = (
            None
            if i % 41 == 0
            else datetime(2025, 3, 1, tzinfo=UTC) + timedelta(hours=rng.randrange(120))
        )
        rows.append(
            {
                "sample_id": first_id + 6 * i,
                "winery_id": winery_id,
                "measured_at": measured_at,
                **values,
            }
        )
    return rows


def _generate_csv_lines():
    header = ",".join(name.replace("_", " ") for name in (*wine.FEATURES, "quality"))
    features = ",".join(["1.5"] * 11)
    fields = [
        "7",
        "7.0",
        "7.5",
        "+.5",
        "5.",
        "1e2",
        "1E400",
        "1d",
        "0x1p3",
        "Infinity",
        "٣",
        "NA",
        "n/a",
        "",
        " 3\t",
        "-",
    ]
    fields += ["2147483648", "9223372036854775808", "\u00a01", "1" * 400 + "x"]
    files = {
        "big.csv": [header]
        + [f"{features},{i % 7}" for i in range(150)]
        + [header, features, f"{features},1,2"],
        "marked.csv": [
            None,
            " \t",
            "\ufeff pH ,Quality,ph,\r",
            "3.1,5,word,\r",
            "\r",
            "3.1,5,word,\r",
            "3,1,5,x,\r",
        ],
        "a b+c%20/d=e.csv": [
            "alcohol,quality",
            *(f"{field},1" for field in fields),
            *(f"1,{field}" for field in fields),
        ],
        "header only.csv": [header],
        "": ["ph", "3"],
        "_viño 😀.csv.gz": ["ph", "4"],
        "blank.csv": ["", None],
        "types.csv": [
            "whole,wide,empty,decimal",
            "1,9223372036854775808,NULL,1",
            "-2,3,nan,2e0",
        ],
    }
    files |= {f"small_{i}.csv": ["density", str(i)] for i in range(25)}
    lines = sorted(
        (line_no, name, text)
        for name, texts in files.items()
        for line_no, text in enumerate(texts)
    )
    return [
        {"line_id": 3 * i, "file_name": name, "line_text": text}
        for i, (_, name, text) in enumerate(lines)
    ]


def _generate_predictions(rng, samples):
    rows = []
    for i in range(1500):
        study_id = rng.choice((1, 1, 2, 3))
        family = rng.choice(("knn", "mlp", "Knn"))
        classes = ((0, 1), (0, 0), (3, 5, 6, 9))[study_id - 1]
        grid_order = rng.randrange(3)
        actual = rng.choice(classes)
        rows.append(
            {
                "prediction_id": 10 * i,
                "study_id": study_id,
                "model_family": family,
                "grid_order": grid_order,
                "outer_split": rng.randrange(3),
                "inner_split": rng.randrange(
                    0 if (study_id, family) == (3, "mlp") else -1, 4
                ),
                "sample_id": rng.choice(
                    (
                        None,
                        1,
                        samples[3]["sample_id"],
                        *[rng.choice(samples)["sample_id"]] * 2,
                    )
                ),
                "actual": None if rng.random() < 0.05 else actual,
                "predicted": (
                    rng.choice((actual, actual, None, *classes))
                    if grid_order
                    else classes[0]
                ),
                "logged_at": datetime(2026, 1, 1, tzinfo=UTC)
                + timedelta(minutes=rng.randrange(9000)),
            }
        )
    return rows + rng.sample(rows, 100) + [rows[7]] * 700


def _generate_exams(rng):
    rows = []
    for i in range(130):
        row = {
            name: rng.choice(list(codes))
            for name, codes in lenses.CATEGORY_CODES.items()
        }
        if i % 6 == 0:
            row[rng.choice(list(row))] = rng.choice(
                (None, "", "Soft", " yes", "é", "e\u0301", "😀", "￮")
            )
        rows.append({"exam_id": 5 * i - 40, **row})
    return rows


def _generate_specimens(rng):
    rows = []
    for i in range(400):
        age = rng.uniform(1, 17)
        row = {
            name: round(rng.gauss(age, 3) / 20, 1 + j % 2)
            for j, name in enumerate(abalone.MEASUREMENT_COLUMNS)
        }
        row["rings"] = rng.choice(
            [round(2 * age) / 2] * 30 + [0.5, 30.5, 31.0, -1.0, 1e30]
        )
        if i % 15 == 0:
            row[rng.choice(list(row))] = rng.choice(_EDGE_CASE_READINGS)
        rows.append(
            {
                "specimen_id": i**2,
                "sex": rng.choice([*"MFI" * 20, None, "m", ""]),
                **row,
            }
        )
    return rows


def _generate_category_lines(rng, layout):
    rows = []
    for i in range(340):
        fields = [rng.choice([*"abc" * 12, "?", "", " a", "A"]) for _ in layout.fields]
        fields[layout.fields.index(layout.class_field)] = rng.choice(
            [fields[2]] * 6 + [fields[3], "c\r"]
        )
        text = rng.choice(
            [",".join(fields)] * 50
            + [None, "", ",".join(fields[1:]), ",".join(fields) + ",\t"]
        )
        rows.append({"line_id": 7 * i, "line_text": text})
    return rows


def _generate_embeddings(rng):
    rows = []
    for i in range(160):
        label = rng.choice((-3, 0, 8, 40))
        vector = [
            rng.gauss(label / 20 if dim % 9 == 0 else 0, 1) for dim in range(63)
        ] + [0.25]
        if i % 3 == 0:
            vector = [0.25] * 64
        vector = rng.choice(
            [vector] * 40
            + [None, vector[1:], [None, *vector[1:]], [math.nan, *vector[1:]]]
        )
        rows.append(
            {"vec_id": i, "embedding": vector, "label": None if i % 50 == 1 else label}
        )
    return rows


def write_table(data_dir, table_name, rows):
    """Write a list of dicts as a Parquet input table, using the real table's column types."""
    table = pa.Table.from_pylist(rows)
    type_overrides = dict.fromkeys(_NARROW_COLUMNS, pa.int32()) | {
        "embedding": pa.list_(pa.float32())
    }
    schema = pa.schema(
        [
            (field.name, type_overrides.get(field.name, field.type))
            for field in table.schema
        ]
    )
    pq.write_table(table.cast(schema), f"{data_dir}/{table_name}.parquet")


def write_edge_case_tables(data_dir, seed=1):
    """Generate every input table and write it to Parquet with its rows in random order."""
    rng = random.Random(seed)
    layouts = (category_files.CARS, category_files.MUSHROOMS)
    entries = [
        {
            "dataset": layout.dataset,
            "field_no": i + 1,
            "field_name": name,
            "category": category,
            "code": code,
        }
        for layout in layouts
        for i, name in enumerate(layout.fields)
        for code, category in enumerate("cabxy")
    ]
    samples = _generate_analyses(rng, 800, first_id=-300)
    tables = {
        "wine_samples": samples,
        "wine_holdout": _generate_analyses(rng, 200, first_id=0),
        "wine_csv_lines": _generate_csv_lines(),
        "fold_predictions": _generate_predictions(rng, samples),
        "lens_exams": _generate_exams(rng),
        "abalone_specimens": _generate_specimens(rng),
        "category_codes": [{"entry_id": i, **entry} for i, entry in enumerate(entries)],
        "embeddings": _generate_embeddings(rng),
        **{
            category_files.get_lines_table_name(layout): _generate_category_lines(
                rng, layout
            )
            for layout in layouts
        },
    }
    for table_name, rows in tables.items():
        write_table(data_dir, table_name, rng.sample(rows, len(rows)))
