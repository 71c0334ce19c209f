"""Country names matched over three levels (all names made up for the test or common spellings)."""

from epiframe.operators import locations


def match(spark, entities, names):
    found = locations.match_names(spark.createDataFrame([(e,) for e in entities], "country string"),
                                  spark.createDataFrame([(n,) for n in names], "place string"))
    return {r.entity: (r.location, r.rule) for r in found.collect()}


def test_levels_from_strict_to_loose(spark):
    found = match(spark,
                  ["Norland", "norland ", "Korea, South", "São Pedro", "Sao Pedro", "Republic", "Alone", "Twin", "The Isles", "Isles, The"],
                  ["Norland", " NORLAND", "South Korea", "São  pedro", "The Republic", "TWIN", "twin ", "Isles", None, "Elsewhere"])
    assert found == {
        "Norland": ("Norland", "exact"), "norland ": (" NORLAND", "spelling"), "Korea, South": ("South Korea", "words"),
        "São Pedro": ("São  pedro", "spelling"), "Sao Pedro": (None, "none"), "Republic": (None, "none"),
        "Alone": (None, "none"), "Twin": (None, "ambiguous"), "The Isles": (None, "ambiguous"), "Isles, The": (None, "ambiguous")}


def test_no_location_serves_two_entities(spark, data_root):
    from epiframe.plans import jobs
    mapping = jobs.reconcile_locations(spark, f"{data_root}/sf0.01").collect()
    used = [r.location for r in mapping if r.location is not None]
    assert len(used) == len(set(used)) and {"spelling", "words"} & {r.rule for r in mapping}
    assert len({r.entity for r in mapping}) == len(mapping)


def test_empty_tables(spark):
    assert match(spark, [], ["X"]) == {} and match(spark, ["X"], []) == {"X": (None, "none")}
