"""Reading a comma-separated listing export as text, bound by header name."""

import pytest

from landlens.operators import cleaning
from landlens.plans import jobs
from landlens.sources import tables

HEADER = "price_per_m2_million,district,listing_id,area_m2,frontage_m,road_width_m,district_code,price_million_vnd,property_type"


def test_csv_export_binds_by_name_and_keeps_text(spark, tmp_path):
    lines = [HEADER]
    for i in range(1, 31):
        lines.append(f"{40 + i},Cam Le,{i},{100 + i},5,7.5,6,{(40 + i) * (100 + i)},land")
    lines.append('50,"Hai Chau",99,NA,5,7,1,5000,land')       # NA text stays text, then fails parsing
    lines.append('50,N/A,98,100,5,7,1,5000,land')              # a missing-value district
    lines.append('50," Hai Chau",97," 100 ",5,7,1,5000,land')  # spaces kept in the name, trimmed in numbers
    path = tmp_path / "export.csv"
    path.write_text("\n".join(lines) + "\n")
    raw = tables.scan_listings(tables.read_listings_csv(spark, str(path)))
    assert dict(raw.dtypes)["area_m2"] == "string"
    assert raw.columns[:3] == ["listing_id", "property_type", "area_m2"]
    parsed = {r.listing_id: r for r in cleaning.coerce_numeric(raw).collect()}
    assert parsed["99"].area_m2 is None and parsed["98"].district is None
    assert parsed["97"].district == " Hai Chau" and parsed["97"].area_m2 == 100.0
    clean = cleaning.clean_listings(raw)
    assert 20 <= clean.count() <= 31


def test_exports_with_differing_column_orders_bind_by_their_own_headers(spark, tmp_path):
    first = tables.REQUIRED_LISTING_COLUMNS
    values = dict(zip(first, ["100", "5", "7", "Cam Le", "6", "5000", "50"]))
    folder = tmp_path / "exports"
    folder.mkdir()
    (folder / "a.csv").write_text(",".join(first) + ",listing_id\n" + ",".join(values[c] for c in first) + ",1\n")
    (folder / "b.csv").write_text("title,listing_id," + ",".join(reversed(first)) + '\n" a ""b"", \\\n c",2,' + ",".join(values[c] for c in reversed(first)) + "\n")
    rows = jobs.import_listing_exports(spark, str(folder), str(tmp_path / "data")).orderBy("listing_id").collect()
    assert [[r[c] for c in first] for r in rows] == [list(values.values())] * 2
    assert [(r.listing_id, r.title) for r in rows] == [(1, None), (2, ' a "b", \\\n c')]
    (folder / "c.csv").write_text("listing_id,area_m2,district\n3,100,Cam Le\n")
    with pytest.raises(tables.MissingColumnsError, match="frontage_m, road_width_m, district_code, price_million_vnd, price_per_m2_million"):
        jobs.import_listing_exports(spark, str(folder), str(tmp_path / "none"))
    assert not (tmp_path / "none").exists()
