from kerbstone.plans.masterdata.addresses import standardise_addresses
from kerbstone.plans.masterdata.matching import match_licences_to_premises
from tests.support import records, collect_sorted_rows, get_sample_folder, write_source


def site(id_local, street, house_number, x=None, neighbourhood="SOL  ") -> dict:
    return {
        "id_local": id_local,
        "desc_distrito_local": "Centro",
        "desc_barrio_local": neighbourhood,
        "desc_vial_edificio": street,
        "num_edificio": house_number,
        "coordenada_x_local": x,
        "coordenada_y_local": "1080",
    }


def test_addresses_are_standardised_imputed_and_corrected_by_majority_vote(
    spark, tmp_path, target
):
    source = write_source(
        tmp_path / "in",
        premises=[
            site(1, "AVDA. Olmos", 7, "1080"),
            site(2, None, 9, "1090", " "),
            site(3, "C/ Pez", 2),
            site(4, None, 0, "9000"),
        ],
        terraces=[site(1, "Avenida de Olmos", 5, "0")],
        licences=[
            site(1, None, 5),
            site(None, None, 0, "1080,5"),
            site(3, "Calle Pez", 4),
        ],
    )
    standardised_df = standardise_addresses(spark, source, target.path)
    assert collect_sorted_rows(
        standardised_df.select(
            "dataset", "row_no", "street", "house_number", "x", "filled", "corrected"
        )
    ) == [
        ("licences", 1, "avenida olmos", 5, 1080.0, ["street"], []),
        ("licences", 2, "avenida olmos", 5, 1080.5, ["house_number", "street"], []),
        ("licences", 3, "calle pez", 2, None, [], ["house_number"]),
        ("premises", 1, "avenida olmos", 5, 1080.0, [], ["house_number"]),
        ("premises", 2, "avenida olmos", 9, 1090.0, ["neighbourhood", "street"], []),
        ("premises", 3, "calle pez", 2, None, [], []),
        ("premises", 4, None, None, 9000.0, [], []),
        ("terraces", 1, "avenida olmos", 5, 1080.0, [], []),
    ]
    addresses_df = (
        target.table("addresses").read().select("street", "house_number", "n_rows")
    )
    assert collect_sorted_rows(addresses_df) == [
        ("avenida olmos", 5, 4),
        ("avenida olmos", 9, 1),
        ("calle pez", 2, 2),
    ]


def test_colocated_premises_use_majority_house_number_unless_difference_is_large(
    spark, tmp_path
):
    premises = [
        site(id_local, "Calle Pez", house_number, "1080")
        for id_local, house_number in enumerate([8, 8, 6, 90])
    ]
    standardised_df = standardise_addresses(
        spark, write_source(tmp_path, premises=premises)
    )
    assert collect_sorted_rows(standardised_df.select("id_local", "house_number")) == [
        (0, 8),
        (1, 8),
        (2, 8),
        (3, 90),
    ]


def test_edge_case_rows_are_preserved_with_one_address_per_premises(spark, odd):
    standardised_df = standardise_addresses(spark, odd)
    datasets = ("premises", "terraces", "licences")
    expected = sorted(
        (name, row["row_no"]) for name in datasets for row in records(odd, name)
    )
    assert collect_sorted_rows(standardised_df.select("dataset", "row_no")) == expected
    with_id_df = standardised_df.dropna(subset="id_local")
    n_premises = with_id_df.select("id_local").distinct().count()
    assert with_id_df.select("id_local", "address_id").distinct().count() == n_premises


def test_matching_recovers_masked_ids_and_leaves_unknown_premises_unmatched(
    spark, tmp_path, target
):
    licences, premises = (
        records(get_sample_folder("sf0.01"), name) for name in ("licences", "premises")
    )
    premises = [row for row in premises if row["row_no"] % 20]
    premises_ids = {row["id_local"] for row in premises} - {None}
    linked_licences = [row for row in licences if row["id_local"] in premises_ids]
    masked_ids = {
        row["row_no"]: row["id_local"]
        for row in linked_licences
        if row["row_no"] % 7 == 0
    }
    licences = [
        {**row, "id_local": None} if row["row_no"] in masked_ids else row
        for row in licences
    ]

    source = write_source(tmp_path / "in", licences=licences, premises=premises)
    results = match_licences_to_premises(spark, source, target.path).collect()
    assert {row.row_no for row in results} == {
        row["row_no"] for row in licences if row["id_local"] not in premises_ids
    }
    matched_rows = [
        row for row in results if row.row_no in masked_ids and row.matched_id_local
    ]
    is_correct = [
        row.matched_id_local == masked_ids[row.row_no] for row in matched_rows
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct) and sum(is_correct) >= 0.85 * len(
        masked_ids
    )
    unknown_id_matches = [
        row.matched_id_local for row in results if row.link_status == "unknown"
    ]
    assert len(unknown_id_matches) > 100 and unknown_id_matches.count(
        None
    ) >= 0.9 * len(unknown_id_matches)
    assert target.read_log().first().precision >= 0.95


def test_returns_no_matches_without_linked_licences(spark, tmp_path):
    licences = [site(None, "Calle Pez", 2), site(8, None, None)]
    source = write_source(
        tmp_path, licences=licences, premises=[site(1, "Calle Pez", 2)]
    )
    result_df = match_licences_to_premises(spark, source)
    assert collect_sorted_rows(result_df) == [
        (1, None, "missing", None, None),
        (2, 8, "unknown", None, None),
    ]
