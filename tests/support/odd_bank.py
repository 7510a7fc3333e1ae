"""Edge-case biobank test data with many ties, nulls, duplicates, malformed and boundary values.

All names, numbers and dates are synthetic. The data is skewed so that one pid accounts for about
a third of each table, and dates cluster around the cutoffs used by the jobs.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta

from cryoledger.plans.deliveries.layouts import CSV_FILES
from cryoledger.protocol import CLINIC_SHEETS
from tests.support.tables import records

HOT_PID = 1000
FIRST_NAMES = [
    "Ann",
    "ann",
    "Bo",
    "Zoë",
    "Zoe\u0308",
    "",
    "Mary Jo",
    "Cy",
    "\U0001d4d0l",
]
LAST_NAMES = [
    "Lee",
    "Lee ",
    "De Vos",
    "De  Vos",
    "",
    "Ng",
    "O'Hara",
    "Lea",
    "Lee\r",
    "Ｚ",
]
TYPES = [
    "Plasma",
    "Plasma",
    "Serum",
    "Whole Blood (for DNA)",
    "PAX",
    "PAXgene",
    "PBMC",
    "PBMCs",
]
TYPES += ["PBMC/DNA", "RNA (Tempus or PAXgene)", "Urine", "plasma", "Plasma ", ""]
MALFORMED_DATES = [
    "",
    " ",
    "unknown",
    "2023-02-29",
    "2/30/2024",
    "2024-1-5",
    "2024-01-05T10:00:00",
]
MALFORMED_DATES += [
    "2024-01-05 24:00:00",
    "1/5/2024 9:60",
    "13/1/24",
    "2024-01-05\n",
    "1/5/24 9:00",
]
TIMES = [
    "00:00:00",
    "09:30:00",
    "09:30:20",
    "10:45:00",
    "23:59:59",
    "24:00:00",
    "9:30:00",
    "noon",
]
NOTES = [None] * 6 + ["Not Available", "Thawed, Not Available", "not available", ""]
VOLUMES = [0.5, 1.0, 1.25, 0.0, -1.0, 500.0, float("nan"), float("inf")]
DICTIONARY = records(
    "export_name field_name dtype",
    *[(export, "PID", "int64") for export in "pdvs"],
    ("p", "Smoker", "bool"),
    ("p", "Post.Code", "int"),
    ("p", "Post.Code", "object"),
    ("p", "pid", "str"),
    ("p", "file_id", "float"),
    ("p", "Copay", "money"),
    ("d", "DxDate", "datetime64[ns]"),
    ("d", "Grade", "int"),
    ("d", "Unused", "category"),
    ("v", "VisitDate", "datetime64[ns]"),
    ("v", "Marker", "float64"),
    ("v", "Copay", "float"),
    ("v", "Copay", None),
    ("v", None, "int"),
    ("s", "Tubes", "int64"),
    ("s", "it's `odd`", "str"),
    *[
        ("v", "VID", "str"),
        ("s", "VID", "str"),
        ("s", "SpID", "str"),
        ("d", "Stage", "str"),
    ],
    ("p", "BirthDate", "datetime64[ns]"),
    ("x", "Elsewhere", "int"),
)


class _DataGenerator(random.Random):
    def maybe(self, value, nulls: float = 0.08):
        return None if self.random() < nulls else value

    def pick(self, values):
        return self.maybe(self.choice(values))

    def pid(self):
        return self.maybe(HOT_PID if self.random() < 0.33 else self.randint(-2, 70))

    def day(self) -> date:
        cutoffs = [
            date(2024, 7, 1),
            date(2024, 5, 6),
            date(2024, 3, 10),
            date(2024, 1, 1),
        ]
        cutoffs += [date(2023, 11, 5), date(2023, 7, 1), date(2022, 2, 28)]
        return self.choice(cutoffs) + timedelta(
            self.choice([0, 0, 0, -1, 1, 2, -56, -57, 55])
        )

    def moment(self) -> datetime:
        minutes = self.choice([0, 0, 0, 150, 570, 600, 700, 1439])
        return datetime.fromordinal(self.day().toordinal()) + timedelta(minutes=minutes)

    def typed_date(self):
        ts = self.moment()
        variants = [
            f"{ts:%Y-%m-%d}",
            f" {ts} ",
            f"{ts.month}/{ts.day}/{ts.year}",
            f"{ts:%m/%d/%y}",
        ]
        variants.append(f"{ts.month}/{ts.day}/{ts.year} {ts.hour}:{ts:%M}")
        return self.pick(MALFORMED_DATES if self.random() < 0.08 else variants)

    def code(self, numbers):
        number = self.choice(numbers)
        if self.random() < 0.02:
            return self.choice(["", "yes", "1.5", "1.", "١", "1\n", "1" * 19])
        return self.pick([f"{number}", f"{number}", f"{number}.0", f" {number:+03d} "])

    def mrn(self):
        number = self.randint(0, 90)
        return self.pick(
            [f"{number:09d}"] * 4 + [f"{number}", f"{number}.0", "pending", "-7"]
        )

    def name(self) -> dict:
        return {
            "first_name": self.pick(FIRST_NAMES),
            "last_name": self.pick(LAST_NAMES),
        }

    def pasted(self):
        separators = [" "] * 8 + ["  ", "\t", "\u00a0", "", " x"]
        lines = (
            self.choice(FIRST_NAMES)
            + self.choice(separators)
            + self.choice([*LAST_NAMES, "Nobody"])
            for _ in range(self.randint(0, 7))
        )
        return self.maybe("\n".join(lines))

    def specimen(self):
        return self.pick(
            [f"S{self.randint(1, 60)}"] * 12 + ["s1", "S2 ", " ", "straße"]
        )

    def rows(self, count: int, row_factory) -> list[dict]:
        base_rows = [row_factory() for _ in range(count)]
        return self.sample(base_rows + base_rows[: count // 8], count + count // 8)

    def patient(self) -> dict:
        pid = self.pid()
        return {
            "pid": pid,
            "registry": self.choice("prbtprbtP"),
            "mrn": self.mrn(),
            "birth_date": self.maybe(
                date(1950 + (pid or 0) % 2, 3, self.randint(1, 3))
            ),
            "sex": self.pick("MMMMMMMMMF"),
            **self.name(),
        }

    def consent(self) -> dict:
        return {
            "pid": self.pid(),
            "sheet": self.choice([*CLINIC_SHEETS * 4, "Archive", "clinic a"]),
            "initial_visit": self.maybe(self.moment()),
            "cancer_type": self.code([0, 0, 0, 0, 1, 2, 3, 4, 5, -1]),
            "consent_to_biorepository": self.code([1, 1, 1, 1, 1, 1, 0, 2, 3, 9]),
            "consent_to_blood": self.code([1, 1, 1, 0, 2]),
            "most_recent_blood": self.typed_date(),
            "medical_oncologist": self.code(range(6)),
            "consented_by": self.pick(["staff_1", "staff_2", ""]),
            **self.name(),
        }

    def draw(self) -> dict:
        return {
            "pid": self.pid(),
            "registry": self.choice("prbtx"),
            "vid": self.pick(["V1", "V2"]),
            "sp_id": self.specimen(),
            "collection_date": self.typed_date(),
            "proc_type": self.pick(TYPES),
            "entered_at": self.maybe(self.moment()),
        }

    def slot(self) -> dict:
        box = self.choice(
            ["Box 1", "Box 1", "Box 1", "Box 10", "Box 2", "box 2", "", "É"]
        )
        return {
            "pid": self.pid(),
            "box": box,
            "box_position": self.code(range(-1, 84)),
            "specimen_id": self.specimen(),
            "disease_db": self.pick(["Prostate", "Renal", "renal"]),
            "collection_date": self.maybe(self.moment()),
            "processing_type": self.pick(TYPES),
            "volume_ml": self.pick(VOLUMES),
            "draw_time": self.pick(TIMES),
            "freeze_time": self.pick(TIMES),
            "processor": self.pick(["tech_1", "tech_2"]),
            "comment_text": self.maybe(
                f"Split from {self.specimen() or ''}", nulls=0.88
            ),
            "availability_note": self.choice(NOTES),
        }

    def request(self) -> dict:
        id_kind = self.pick(["PID", "PID", "MRN", "MRN", "Names", "pid"])
        return {
            "request_id": self.choice([1, 1, 1, 1, *range(2, 10)]),
            "id_kind": id_kind,
            "pid": self.pid(),
            "id_text": self.pasted() if id_kind == "Names" else self.mrn(),
        }

    def csv_text(self, file_name: str) -> str:
        def random_text():
            return self.pick(
                ["007", "a,b", 'said "no"', "two\r\nlines", " ", "NA", "#N/A", "na"]
            )

        def random_number():
            return self.pick(
                ["1.5", " -2e3", ".5", "7.", "+0", "-0.0"] * 4 + ["inf", "1,5", "1d"]
            )

        def random_visit_id():
            return self.pick(["V1", "V1", "V1", "v1"])

        generators_by_layout = {
            "id_key": {
                "MRN": self.mrn,
                "FirstName": random_text,
                "LastName": random_text,
                "Sex": random_text,
                "": random_text,
            }
            | {"BirthDate": self.typed_date},
            "draws": {
                "VID": random_text,
                "SpID": random_text,
                "ProcType": lambda: self.pick(TYPES),
            }
            | {"CollectionDate": self.typed_date, "EnteredAt": self.typed_date},
            "mets": {
                "BodySite": random_text,
                f"Extra {file_name[-5]}": random_text,
                "": random_text,
                "NA": random_text,
            }
            | {"FoundOn": self.typed_date},
            "export_p": {
                "Smoker": lambda: self.pick(["1", "0", "TRUE", " false", "tRue", "2"])
            }
            | {
                "Post.Code": random_text,
                "pid": random_text,
                "file_id": random_number,
                "BirthDate": self.typed_date,
            },
            "export_d": {
                "DxDate": self.typed_date,
                "Grade": lambda: self.code(range(4)),
            }
            | {"Stage": random_text},
            "export_v": {
                "VisitDate": self.typed_date,
                "Marker": random_number,
                "VID": random_visit_id,
            },
            "export_s": {
                "Tubes": lambda: self.code(range(9)),
                "it's `odd`": random_text,
            }
            | {"VID": random_visit_id, "SpID": random_text},
        }
        generators = {"PID": lambda: self.code(range(12))}
        generators |= (
            generators_by_layout.get(file_name[:-4])
            or generators_by_layout[file_name[:-6]]
        )
        headers = [header for header in generators if self.random() < 0.92]
        headers += ["PID"] * (self.random() < 0.2) + ["Copay"] * (self.random() < 0.2)
        self.shuffle(headers)

        buffer = io.StringIO()
        quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(
            buffer, lineterminator=self.choice(["\n", "\r\n"]), quoting=quoting
        )
        writer.writerow(headers)
        for _ in range(self.choice([0, 6, 12, 12])):
            record = [generators.get(header, random_text)() for header in headers]
            writer.writerow(
                self.choice([record] * 8 + [record[:-1], [*record, "more"], []])
            )
        return self.choice(["", "", "\ufeff"]) + (
            buffer.getvalue() if self.random() < 0.95 else ""
        )


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every source table except the workbooks."""
    generator = _DataGenerator(seed)
    full_box = [
        {"pid": 5, "box": "Full", "box_position": str(slot)} for slot in range(1, 82)
    ]
    deliveries = [(site, name) for site in (1, 2, 3, 4) for name in CSV_FILES]
    return {
        "registry_patients": generator.rows(110, generator.patient),
        "consent_log": generator.rows(260, generator.consent),
        "blood_draws": generator.rows(700, generator.draw),
        "box_slots": [
            *generator.rows(800, generator.slot),
            *full_box,
            {"box": "Empty"},
        ],
        "mets_findings": generator.rows(
            50,
            lambda: {
                "pid": generator.pid(),
                "registry": "p",
                "found_on": generator.maybe(generator.day()),
            },
        ),
        "schedules": [
            {
                "schedule_id": n,
                "clinic_date": generator.maybe(generator.day()),
                "names_raw": generator.pasted(),
            }
            for n in range(40)
        ],
        "lookup_requests": generator.rows(60, generator.request),
        "csv_files": [
            {
                "file_id": n,
                "site_id": site,
                "file_name": name,
                "file_text": generator.csv_text(name),
            }
            for n, (site, name) in enumerate(deliveries)
        ],
        "export_dictionary": [
            {"line_no": n, **entry} for n, entry in enumerate(DICTIONARY)
        ][::-1],
    }
