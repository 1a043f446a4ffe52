"""A small synthetic dataset of edge cases: nulls, ties, duplicates, near-identical codes and unusual text."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from fundlabel.sources.tables import table_path

# Synthetic descriptions that are deliberately malformed or unusual.
DESCRIPTIONS = [
    None,
    "",
    " \t",
    "NA",
    "null",
    "12 3%",
    "SUP. 2sup suprimentos sup_a",
    "alfa beta",
    "Beta ALFA",
    "alfa alfa gama\n",
    ' "gama", delta; \\ "" ',
    "back\\",
    '\\"',
    "#alfa\r\nbeta\rgama",
    "\ufeffalfa\x00beta",
    "Ações na\u0303o\u00a0cotadas\u2003m² ½x Ⅲb",
    "İSTANBUL ΟΔΟΣ 基金 😀😀 𝐀𝐁 ｚｚ 𝐀",
    "abcdefghijklmno abcdefghijklmnop _beta a_ ab٣cd",
    "delta " * 3_000 + "omega",
]
CODES = {
    "entity_code": ["007", "7", "", None],
    "counterparty_code": ["CP1", None],
    "info_type": ["A", "P", "a", "A ", "", None],
    "instrument_type": ["F21", "F3_P", "A", "", None],
    "maturity": ["01", "1", "_Z", "NA", None],
    "sector": ["S11", "S11", "S122", "S122 ", "s11", "", "S15", "all", None],
    "territory": ["AAA", "AAA", "aaa", "-99", "_Z", "", "𝐀", "ｚ", "S11", None],
}


def write_edge_case_tables(schema_dir: str, folder: Path) -> str:
    """Write each table to ``folder`` using its schema from ``schema_dir``, and return the output path."""
    rng = random.Random(5)

    def make_record(**overrides) -> dict:
        codes = {name: rng.choice(values) for name, values in CODES.items()}
        return {**codes, "description": rng.choice(DESCRIPTIONS), **overrides}

    def sample_ids(n: int) -> list[int]:
        return rng.sample([*range(-20, 400), *range(2**53, 2**53 + 400)], n)

    def random_timestamp() -> datetime:
        return datetime(2024, 12, 31, 23, 59, 59, 999_999) + timedelta(
            rng.choice([0, 31, 88]), 0, rng.randrange(2)
        )

    def make_entry(entry_id: int) -> dict:
        values = make_record(entry_id=entry_id, submitted_at=random_timestamp())
        required_fields = (
            "info_type",
            "instrument_type",
            "maturity",
            "sector",
            "territory",
        )
        return values | {
            name: "NEW" for name in required_fields if values[name] is None
        }

    def make_scored_record(row_id: int, model_name: str) -> dict:
        values = make_record(
            row_id=row_id, model_name=model_name, scored_at=random_timestamp()
        )
        for target in ("sector", "territory"):
            values[f"{target}_pred"] = (
                None
                if model_name == "mute"
                else rng.choice([values[target], *CODES[target]])
            )
            values[f"{target}_confidence"] = rng.choice(
                [None, 0.0, 0.1, 0.3, 0.49999999999999994, 0.5, 0.7, 1.0]
            )
        return values | {"data_split": rng.choice(["train", "test", "test", "live"])}

    def make_metrics_row(line_no: int) -> dict:
        names = [
            f"{metric}_{target}"
            for metric in ("accuracy", "precision", "recall")
            for target in CODES
        ]
        values = {name: rng.choice([None, 0.1, 0.2, 0.3, 0.4]) for name in names}
        return {
            "line_no": line_no,
            "model_name": rng.choice(["knn", "KNN", "mute", "xg_boost"]),
            **values,
        }

    entries = [make_entry(entry_id) for entry_id in sample_ids(30)]
    probabilities = [
        None,
        [],
        [0.5, 0.5],
        [0.0],
        [0.1, 0.0625, 0.8125],
        [0.0, 0.1, 0.2, 0.3, 0.4],
        [0.0005, 0.0015],
    ]
    rare_label_records = [
        make_record(row_id=900, sector="WORDLESS", description=None),
        make_record(row_id=901, territory="RARE"),
    ]
    tables = {
        "fund_records": [make_record(row_id=row_id) for row_id in sample_ids(150)]
        + rare_label_records,
        "eval_records": [make_record(row_id=row_id) for row_id in sample_ids(40)],
        "pending_records": [make_record(row_id=row_id) for row_id in sample_ids(60)]
        + [make_record(row_id=900, maturity="UNSEEN")],
        "form_entries": entries + entries[::3] + entries[:2],
        "source_files": [],
        "scored_history": [
            make_scored_record(row_id, name)
            for name in ("xg_boost", "xg_boost_extra", "Zeta", "mute")
            for row_id in sample_ids(150)
        ],
        "class_scores": [
            {
                "row_id": row_id,
                "target_name": target,
                "probabilities": rng.choice(probabilities),
            }
            for row_id in sample_ids(40)
            for target in ("sector", "territory")
        ],
        "word_vectors": [
            {"token": token, "vector": [rng.gauss(0, 1) for _ in range(100)]}
            for token in ("alfa", "beta", "delta", "omega", "na", "基金", "ALFA")
        ],
        "saved_labels": [
            {"target_name": "sector", "label_code": label, "label_index": index}
            for index, label in enumerate(["S122", "GONE", ""])
        ],
        "model_metrics": [make_metrics_row(line_no) for line_no in sample_ids(12)],
        "code_lists": [
            {"field_name": name, "code": values[0], "meaning": f"100% {name}"}
            for name, values in CODES.items()
        ],
        "countries": [
            {"country_id": i, "iso_a3": code, "country_name": f"Country {i}"}
            for i, code in enumerate(["AAA", "-99", "-99", "ZZZ", ""])
        ],
    }
    for name, rows in tables.items():
        schema = pq.read_schema(table_path(schema_dir, name))
        pq.write_table(
            pa.Table.from_pylist(rows, schema), table_path(str(folder), name)
        )
    return str(folder)
