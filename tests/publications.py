"""Synthetic organisation directory records and spreadsheets that follow the published layouts."""

import json
from datetime import UTC, datetime

FETCHED_AT = datetime(2023, 1, 1, tzinfo=UTC)


def record(postcode=None, parents=(), successors=(), role=None):
    def make_links(field, value, codes):
        return [
            None,
            "stray text",
            *(
                {field: value, "Target": {"OrgId": {"extension": code}}}
                for code in codes
            ),
        ]

    organisation = {
        "GeoLoc": {"Location": {"PostCode": postcode}},
        "Roles": {"Role": [7, {"id": role, "primaryRole": True}]},
        "Rels": {
            "Rel": make_links("Status", "Active", parents)
            + make_links("Status", "Inactive", ["Q2"])
        },
        "Succs": {
            "Succ": make_links("Type", "Successor", successors)
            + make_links("Type", "Predecessor", ["A"])
        },
    }
    return json.dumps({"Organisation": organisation})


def sheet(file_id, name, rows, sheet_no=1):
    """Build a sheet's cell records from a mapping of row number to values. Each row starts in column 1."""
    return [
        {
            "file_id": file_id,
            "sheet": name,
            "sheet_no": sheet_no,
            "row_no": row_no,
            "col_no": col_no,
        }
        | {"content": str(value), "num": None if isinstance(value, str) else value}
        for row_no, row in rows.items()
        for col_no, value in enumerate(row, 1)
        if value is not None
    ]


def make_bed_sheet(file_id, period, *trusts):
    rows = {
        5: [None, "Period:", period],
        14: [*[None] * 6, "Available", None, "Occupied"],
        15: [
            None,
            "Year",
            "End",
            "Region",
            "Code",
            "Name",
            *["Total", "General & Acute"] * 2,
        ],
        16: [None, "2020-21", "March", None, None, "Everyone", *[9999] * 4],
    }
    for row_no, (org, available, occupied) in enumerate(trusts, 18):
        rows[row_no] = [
            None,
            "2020-21",
            "March",
            "Y1",
            org,
            "A trust",
            1,
            available,
            1,
            occupied,
        ]
    return sheet(file_id, "Trust by Sector", rows)


def make_referral_sheet(file_id, *data_rows):
    total_header = "Total number of completed pathways (with a known clock start)"
    rows = {
        3: [None, "Period:", "May 2018"],
        14: ["Code", "Name", "F", "Function", ">0-1", ">17-18", ">18-19", total_header],
    }
    for row_no, (org, *values) in enumerate(data_rows, 15):
        rows[row_no] = [org, "A commissioner", "F", *values]
    return sheet(file_id, "ICB", rows)
