"""Hand-computed test cases for curating source rows and delivered files. All data is synthetic."""

from datetime import date, datetime

from tests.support.cases import draws, make_patients, make_site_files, make_slots
from tests.support.tables import to_multiset, records


def test_row_accounting_assigns_first_matching_outcome(run):
    accounting_df = run(
        "source_row_accounting",
        registry_patients=make_patients(
            "pid registry", (1, "p"), (2, "p"), (2, "r"), (3, "x")
        ),
        blood_draws=draws(
            (1, None, None), (1, "2/30/24", None), (None, " 2/29/24 ", None)
        ),
        consent_log=records(
            "sheet pid cancer_type",
            *[("Archive", None, "?"), ("Clinic A", None, "?"), ("Clinic A", 2, "1.5")],
            *[("Clinic B", 1, "9"), ("Clinic C", 2, "1.0"), ("Clinic C", 3, None)],
        ),
        box_slots=make_slots("pid", (None,), (2,), (2,)),
    )
    assert to_multiset(accounting_df) == to_multiset(
        [
            *[
                ("registry_patients", "kept", 3, 3),
                ("registry_patients", "not_read", 1, 0),
            ],
            *(("blood_draws", outcome, 1, 0) for outcome in ("no_date", "bad_date")),
            ("blood_draws", "kept", 1, 1),
            *(
                ("consent_log", outcome, 1, 0)
                for outcome in ("not_read", "no_pid", "bad_code")
            ),
            *(("consent_log", outcome, 1, 1) for outcome in ("kept", "unmatched")),
            ("consent_log", "multiplied", 1, 2),
            *[("box_slots", "no_pid", 1, 0), ("box_slots", "multiplied", 2, 4)],
        ]
    )


def test_snapshot_diff_compares_raw_values_across_midnight_cutoff(run):
    before_cutoff = datetime(2023, 12, 31, 23, 59, 59)
    cutoff = datetime(2024, 1, 1)
    blood_draws = records(
        "sp_id entered_at pid collection_date vid",
        *[
            ("a", before_cutoff, 1, "1/2/23", None),
            ("a", cutoff, 1, "2023-01-02", None),
        ],
        *[
            ("b", None, 2, None, "u"),
            ("b", cutoff, 2, None, "v"),
            ("c", cutoff, 3, None, None),
        ],
        *[("d", before_cutoff, None, None, None), ("d", cutoff, 4, None, None)],
    )
    assert to_multiset(
        run("draws_snapshot_diff", blood_draws=blood_draws)
    ) == to_multiset(
        [
            ("a", "changed", 1, 1, "1/2/23", "2023-01-02", None, None),
            ("c", "added", None, 3, None, None, None, None),
            ("d", "changed", None, 4, None, None, None, None),
        ]
    )


def test_build_mets_unions_by_name_including_header_only_files(run):
    files = make_site_files(
        mets_p="PID,Site\n1,bone\n",
        mets_r="Site,PID\n,02\n",
        mets_b="Grade\n",
        mets_x="X\n1\n",
    )
    assert to_multiset(run("build_mets", csv_files=files)) == to_multiset(
        [
            *[(1, 1, "PID", "1"), (1, 1, "Site", "bone"), (1, 1, "Grade", None)],
            *[(2, 1, "PID", "02"), (2, 1, "Site", None), (2, 1, "Grade", None)],
        ]
    )


def test_identity_extra_columns_are_scoped_to_source_file(run):
    files = make_site_files(
        id_key_p="PID,MRN,FirstName,LastName,Sex,mrn\n1.0,7,Al,Ash,, 07\nnew,8,Bo,Birch,M,8\n",
        id_key_r="Ward,PID,MRN,FirstName,LastName\nNorth,,9,Cy,Cedar\n",
    )
    assert to_multiset(run("identity_extra_columns", csv_files=files)) == to_multiset(
        [
            (1, "p", 1, 1, 1, "Sex", None),
            (1, "p", 1, 1, 1, "mrn", " 07"),
            (1, "r", None, 2, 1, "Ward", "North"),
        ]
    )


def test_specimens_are_annotated_as_of_visit_date(run):
    date_dtype = "datetime64[ns]"
    fields = [
        *((export, "PID", "int64") for export in "pdvs"),
        *[
            ("p", "BirthDate", date_dtype),
            ("d", "DxDate", date_dtype),
            ("d", "Grade", "int64"),
        ],
        *[("d", "Stage", "str"), ("v", "VID", "str"), ("v", "VisitDate", date_dtype)],
        *[("v", "Marker", "float64"), ("s", "VID", "str"), ("s", "SpID", "str")],
    ]
    annotated_df = run(
        "annotate_specimens",
        export_dictionary=records(
            "line_no export_name field_name dtype",
            *((n, *row) for n, row in enumerate(fields)),
        ),
        csv_files=make_site_files(
            export_p="PID,BirthDate\n1,2020-01-01\n",
            export_d="PID,DxDate,Grade,Stage\n"
            "1,1/5/20,9,T4\n1,1/11/20,6,T3\n1,1/11/20,7,T1\n1,1/12/20,8,T2\n",
            export_v="PID,VID,VisitDate,Marker\n1,u,1/3/20,4.5\n1,v,1/11/20,\n1,v,2/1/20,9.0\n",
            export_s="PID,VID,SpID\n1,u,a\n1,v,b\n1,v,b\n1,w,c\n1,,d\n",
            mets_p="PID,FoundOn\n1,1/11/2020 17:00\n",
        ),
    )
    visit_date = date(2020, 1, 11)
    assert to_multiset(annotated_df) == to_multiset(
        [
            (1, "u", "a", date(2020, 1, 3), 2, None, None, None, 4.5, False),
            (1, "v", "b", visit_date, 10, visit_date, 7, "T1", 4.5, True),
            (1, "w", "c", *[None] * 7),
        ]
    )
