"""Bulk patient registration.

Registering one patient means looking the request up against stored
patients, blood types, persons, genders, municipalities, addresses and
states, then inserting up to four rows (municipality, address, person,
patient); each registration sees the rows inserted by earlier ones.

Here a whole batch of requests is processed at once with the same outcome
as registering them one at a time in ``request_id`` order:

1. Every request is joined once to the stored tables (match counts and ids
   per lookup key) and the result is checkpointed.
2. Each request is decided from those stored matches plus what *earlier*
   requests create: per lookup key only the two earliest creating requests
   matter (no creator, one, or an ambiguous two).
3. Where a decision changes, the later requests that ask for the same keys are
   decided again, until no decision changes.  A request depends only on
   earlier requests, so the fixed point is unique and equals the sequential
   result; the number of rounds grows with the longest chain of dependent
   requests, and each takes only those still affected.
4. New ids are dense from each table's maximum plus one, in request order,
   and foreign keys of new rows point at stored rows, rows created by an
   earlier request, or the request's own new parent rows.

The steps, first applying wins: 1 stored or created patient with the same
CURP ignoring case; 2 unknown blood type; 3 a person with equal names and
birth date (new patient only); 4 unknown gender; 5 known municipality and
address (new person and patient); 6 known municipality (also a new
address); 7 unknown state; 8 new municipality, address, person and
patient.  A lookup matching several rows gives ``error='ambiguous'``, an
inserted value wider than its column ``error='too_long'`` and a new address
without a postcode ``error='missing'``; such requests create nothing and use
no ids.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sanatorio.functions.columns import fitted
from sanatorio.operators.keys import dense_positions, running_sums
from sanatorio.session import scratch_path, stored
from sanatorio.sources.tables import Tables, as_tables

STATUS = {
    1: "El paciente ya existe",
    2: "Tipo de sangre no valido",
    3: "Insercion exitosa",
    4: "Genero no valido",
    5: "Insercion exitosa",
    6: "Insercion exitosa",
    7: "Estado no valido",
    8: "Insercion exitosa",
}

PERSON_KEY = ["nombre", "paterno", "materno", "nacimiento"]
ADDRESS_KEY = ["calle", "cpostal", "numerocalle"]

# Declared widths of the columns a registration writes.
PERSON_WIDTHS = [("nombre", 30), ("paterno", 30), ("materno", 30), ("correo", 40), ("telefono", 10)]
ADDRESS_WIDTHS = [("calle", 30), ("cpostal", 5)]
MUNICIPALITY_WIDTH = 50
CURP_WIDTH = 18


def _too_wide(col: Column, width: int) -> Column:
    return F.coalesce(F.char_length(F.rtrim(col)) > width, F.lit(False))


def _any(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def _count_lookup(requests: DataFrame, table: DataFrame, req_keys: list[Column], tab_keys: list[Column],
                  id_col: Column, name: str, narrow: bool = True) -> DataFrame:
    """Join each request to the number of table rows with equal keys and their smallest id.

    With ``narrow`` the table is first cut to the keys the requests ask for
    (a semi-join that adaptive execution broadcasts when the batch's key set
    is small), so a batch of requests never groups a whole large table; the
    fixed-size catalogue lists skip that step.
    """
    key_names = [f"_{name}_k{i}" for i in range(len(tab_keys))]
    wanted = requests.select(*[k.alias(n) for k, n in zip(req_keys, key_names)]).dropna().distinct()
    tab = table.select(*[k.alias(n) for k, n in zip(tab_keys, key_names)], id_col.alias("_id"))
    tab = tab.dropna(subset=key_names)
    if narrow:
        tab = tab.join(wanted, key_names, "left_semi")
    tab = (tab.groupBy(*key_names)
           .agg(F.count(F.lit(1)).alias(f"{name}_n"), F.min("_id").alias(f"{name}_id")))
    cond = None
    for i, k in enumerate(req_keys):
        c = k == F.col(f"_{name}_k{i}")
        cond = c if cond is None else cond & c
    out = requests.join(tab, cond, "left")
    return (out.withColumn(f"{name}_n", F.coalesce(F.col(f"{name}_n"), F.lit(0)).cast("bigint"))
            .drop(*[f"_{name}_k{i}" for i in range(len(tab_keys))]))


def enrich_requests(t: Tables, requests: DataFrame) -> DataFrame:
    """Requests with their stored-table matches, lookup keys and width flags."""
    r = requests.select(
        "request_id", "nombre", "paterno", "materno", "correo", "nacimiento", "telefono", "genero",
        "calle", "cpostal", "numerocalle", "municipio", "estado", "curp", "tiposangre",
        F.lower(F.col("curp")).alias("k_curp"),
        F.lower(fitted(F.upper(F.col("curp")), CURP_WIDTH)).alias("k_curp_new"),
        *[fitted(F.col(c), w).alias(f"n_{c}") for c, w in [*PERSON_WIDTHS[:3], *ADDRESS_WIDTHS]],
        fitted(F.col("municipio"), MUNICIPALITY_WIDTH).alias("n_municipio"))
    r = _count_lookup(r, t.paciente, [F.col("k_curp")], [F.lower(F.col("curp"))], F.col("id_paciente"), "s_curp")
    cat = t.catalogo.filter(F.col("catalogo").isin("tiposangre", "genero", "municipio", "estado"))
    for lst, name in [("tiposangre", "blood"), ("genero", "gen"), ("municipio", "s_mun"), ("estado", "est")]:
        labels = F.broadcast(cat.filter(F.col("catalogo") == lst).dropDuplicates(["clave"]))
        r = _count_lookup(r, labels, [F.col(lst)], [F.col("etiqueta")], F.col("clave"), name, narrow=False)
    r = _count_lookup(r, t.persona, [F.col(c) for c in PERSON_KEY], [F.col(c) for c in PERSON_KEY],
                      F.col("id_persona"), "s_per")
    r = _count_lookup(r, t.direccion, [F.col(c) for c in ADDRESS_KEY], [F.col(c) for c in ADDRESS_KEY],
                      F.col("id_direccion"), "s_addr")
    return r.select(
        "*",
        _too_wide(F.upper(F.col("curp")), CURP_WIDTH).alias("tl_pac"),
        _any([_too_wide(F.col(c), w) for c, w in PERSON_WIDTHS]).alias("tl_per"),
        _any([_too_wide(F.col(c), w) for c, w in ADDRESS_WIDTHS]).alias("tl_dir"),
        _too_wide(F.col("municipio"), MUNICIPALITY_WIDTH).alias("tl_mun"))


def decision() -> tuple[Column, Column]:
    """Step and error of a request, from stored (s_*) and created (c_*) match counts."""
    curp_hit = F.col("curp").isNotNull() & ((F.col("s_curp_n") + F.col("c_curp")) > 0)
    n_per = F.col("s_per_n") + F.col("c_per")
    n_mun = F.col("s_mun_n") + F.col("c_mun")
    n_addr = F.col("s_addr_n") + F.col("c_addr")
    amb = F.lit("ambiguous")
    step = (F.when(curp_hit, 1)
            .when(F.col("blood_n") == 0, 2)
            .when(F.col("blood_n") >= 2, 0)
            .when(n_per >= 2, 0)
            .when(n_per == 1, 3)
            .when(F.col("gen_n") == 0, 4)
            .when(F.col("gen_n") >= 2, 0)
            .when(n_mun >= 2, 0)
            .when((n_mun == 1) & (n_addr >= 2), 0)
            .when((n_mun == 1) & (n_addr == 1), 5)
            .when(n_mun == 1, 6)
            .when(F.col("est_n") == 0, 7)
            .when(F.col("est_n") >= 2, 0)
            .otherwise(8))
    too_long = (F.when(step == 3, F.col("tl_pac"))
                .when(step == 5, F.col("tl_pac") | F.col("tl_per"))
                .when(step == 6, F.col("tl_pac") | F.col("tl_per") | F.col("tl_dir"))
                .when(step == 8, F.col("tl_pac") | F.col("tl_per") | F.col("tl_dir") | F.col("tl_mun"))
                .otherwise(False))
    # A new address needs a postcode.
    missing = step.isin(*CREATES["dir"]) & F.col("cpostal").isNull()
    error = F.when(step == 0, amb).when(too_long, F.lit("too_long")).when(missing, F.lit("missing"))
    return step.alias("paso"), error.alias("error")


# What each successful step creates.
CREATES = {"pac": [3, 5, 6, 8], "per": [5, 6, 8], "dir": [6, 8], "mun": [8]}
# Key a creator exposes to later requests, as its row is stored, and the key a request probes with, as typed.
CREATOR_KEYS = {"pac": ["k_curp_new"], "per": ["n_nombre", "n_paterno", "n_materno", "nacimiento"],
                "dir": ["n_calle", "n_cpostal", "numerocalle"], "mun": ["n_municipio"]}
PROBE_KEYS = {"pac": ["k_curp"], "per": PERSON_KEY, "dir": ADDRESS_KEY, "mun": ["municipio"]}
COUNT_COL = {"pac": "c_curp", "per": "c_per", "dir": "c_addr", "mun": "c_mun"}


def _creates(kind: str) -> Column:
    return F.col("error").isNull() & F.col("paso").isin(*CREATES[kind])


def _keyed(requests: DataFrame, keys: dict[str, list[str]]) -> DataFrame:
    """(request_id, kind, key) for each kind of which a request has the whole key."""
    parts = [F.struct(F.lit(kind).alias("kind"), F.array(*[F.col(c).cast("string") for c in names]).alias("key"))
             for kind, names in keys.items()]
    return (requests.select("request_id", F.explode(F.array(*parts)).alias("k")).select("request_id", "k.*")
            .filter(F.forall("key", lambda part: part.isNotNull())))


def _met(asked: DataFrame, created: DataFrame) -> DataFrame:
    """What earlier requests create under the keys that requests ask for, one row per request that finds any.

    Per kind, the number of creating requests with a smaller request_id (1, or
    2 for several) and the earliest of them.  Only the two earliest creators
    of a key matter, so a key that many requests create stays small.
    """
    by_age = Window.partitionBy("kind", "key").orderBy("request_id")
    two = (created.withColumn("_place", F.row_number().over(by_age)).filter("_place <= 2").groupBy("kind", "key")
           .agg(F.min("request_id").alias("_first"), F.max("request_id").alias("_second")))
    found = asked.join(two, ["kind", "key"]).filter("_first < request_id")
    several = (F.col("_second") > F.col("_first")) & (F.col("_second") < F.col("request_id"))
    return found.groupBy("request_id").agg(*[column for kind in CREATES for column in (
        F.max(F.when(F.col("kind") == kind, F.when(several, 2).otherwise(1))).alias(COUNT_COL[kind]),
        F.min(F.when(F.col("kind") == kind, F.col("_first"))).alias(f"f_{kind}"))])


def classify_batch(t: Tables, requests: DataFrame) -> DataFrame:
    """Decide every request as sequential calls in request_id order would.

    Returns the enriched requests with ``paso``, ``error`` and what earlier
    requests created for them.  At first each is decided as if it were alone.
    Then, in rounds, only those are decided again that ask for a key which an
    earlier request with a changed decision may create.  Each round settles at
    least the earliest request still open, so the rounds end by themselves.
    """
    enriched = stored(enrich_requests(t, requests), "requests")
    creators = _keyed(enriched, CREATOR_KEYS)
    earliest = creators.groupBy("kind", "key").agg(F.min("request_id").alias("_first"))
    # Only these can ever find a row that the batch creates.
    asked = stored(_keyed(enriched, PROBE_KEYS).join(earliest, ["kind", "key"]).filter("_first < request_id").drop("_first"), "asked")
    creators = stored(creators.join(asked.select("kind", "key").distinct(), ["kind", "key"]), "creators")

    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in COUNT_COL.values()]
    found_columns = [*COUNT_COL.values(), *[f"f_{kind}" for kind in CREATES]]
    judged = ["request_id", *decision(), *found_columns]
    own = enriched.columns

    alone = enriched.withColumns({c: F.lit(None if c.startswith("f_") else 0).cast("bigint") for c in found_columns})
    creates = F.array(*[F.when(_creates(kind), kind) for kind in CREATES])
    decided = stored(alone.select(judged).withColumn("changed", F.exists(creates, lambda k: k.isNotNull())), "decided")
    while decided.filter("changed").limit(1).count():
        moved = (creators.join(decided.filter("changed").select("request_id"), "request_id").groupBy("kind", "key")
                 .agg(F.min("request_id").alias("_since")))
        again = asked.join(moved, ["kind", "key"]).filter("_since < request_id").select("request_id").distinct()
        created = creators.join(decided.select("request_id", creates.alias("_kinds")), "request_id").filter(
            F.array_contains(F.array_compact("_kinds"), F.col("kind")))
        found = _met(asked.join(again, "request_id"), created)
        before = decided.select("request_id", F.struct("paso", "error").alias("_before"))
        new = (enriched.join(again, "request_id").join(found, "request_id", "left")
               .select(*own, *counts, *[f"f_{kind}" for kind in CREATES]).select(judged).join(before, "request_id")
               .withColumn("changed", F.struct("paso", "error") != F.col("_before")).drop("_before"))
        kept = decided.join(again, "request_id", "left_anti").withColumn("changed", F.lit(False))
        decided = stored(kept.unionByName(new), "decided")
    return enriched.join(decided.drop("changed"), "request_id")


def resolve(t: Tables, decided: DataFrame) -> DataFrame:
    """Attach new ids and the resolved foreign keys of every created row.

    New ids of each kind are the table's maximum plus the running count of
    creating requests in request order, all four kinds in one pass.
    """
    bases = (t.paciente.agg(F.coalesce(F.max("id_paciente"), F.lit(0)).alias("_base_pac"))
             .crossJoin(t.persona.agg(F.coalesce(F.max("id_persona"), F.lit(0)).alias("_base_per")))
             .crossJoin(t.direccion.agg(F.coalesce(F.max("id_direccion"), F.lit(0)).alias("_base_dir")))
             .crossJoin(t.catalogo.filter(F.col("catalogo") == "municipio").agg(
                 F.coalesce(F.max("clave"), F.lit(0)).alias("_base_mun"))))
    flags = decided.select("request_id", *[_creates(kind).cast("int").alias(f"_cr_{kind}") for kind in CREATES])
    counted = running_sums(flags, [F.asc("request_id")], [f"_cr_{kind}" for kind in CREATES])
    ids = counted.crossJoin(F.broadcast(bases)).select(
        "request_id", *[F.when(F.col(f"_cr_{kind}") == 1, F.col(f"_base_{kind}") + F.col(f"_cr_{kind}_acum"))
                        .alias(f"new_{kind}") for kind in CREATES])
    out = decided.join(ids, "request_id", "left")
    for kind in CREATES:
        # The id given to the earliest earlier creator this request found.
        found = ids.select(F.col("request_id").alias(f"f_{kind}"), F.col(f"new_{kind}").alias(f"fid_{kind}"))
        out = out.join(found, f"f_{kind}", "left")
    step = F.col("paso")
    ok = F.col("error").isNull()
    id_persona = (F.when(ok & (step == 3), F.when(F.col("s_per_n") == 1, F.col("s_per_id")).otherwise(F.col("fid_per")))
                  .when(ok & step.isin(5, 6, 8), F.col("new_per")))
    id_direccion = (F.when(step == 5, F.when(F.col("s_addr_n") == 1, F.col("s_addr_id")).otherwise(F.col("fid_dir")))
                    .when(step.isin(6, 8), F.col("new_dir")))
    id_municipio = (F.when(step == 6, F.when(F.col("s_mun_n") == 1, F.col("s_mun_id")).otherwise(F.col("fid_mun")))
                    .when(step == 8, F.col("new_mun")))
    return out.select("*", id_persona.alias("id_persona"), id_direccion.alias("id_direccion"),
                      id_municipio.alias("id_municipio"))


def new_rows(resolved: DataFrame) -> dict[str, DataFrame]:
    """The rows to add to each table, typed as the stored tables."""
    mun = resolved.filter(_creates("mun")).select(
        F.lit("municipio").alias("catalogo"), F.col("new_mun").alias("clave"),
        fitted(F.col("municipio"), MUNICIPALITY_WIDTH).alias("etiqueta"),
        F.lit(None).cast("int").alias("numero"), F.col("est_id").alias("padre"), "request_id")
    dire = resolved.filter(_creates("dir")).select(
        F.col("new_dir").alias("id_direccion"), fitted(F.col("calle"), 30).alias("calle"),
        fitted(F.col("cpostal"), 5).alias("cpostal"), "numerocalle", "id_municipio", "request_id")
    per = resolved.filter(_creates("per")).select(
        F.col("new_per").alias("id_persona"), *[fitted(F.col(c), w).alias(c) for c, w in PERSON_WIDTHS[:3]],
        fitted(F.col("correo"), 40).alias("correo"), "nacimiento", fitted(F.col("telefono"), 10).alias("telefono"),
        F.col("gen_id").alias("id_genero"), "id_direccion", "request_id")
    pac = resolved.filter(_creates("pac")).select(
        F.col("new_pac").alias("id_paciente"), fitted(F.upper(F.col("curp")), CURP_WIDTH).alias("curp"),
        "id_persona", F.col("blood_id").alias("id_tiposangre"), "request_id")
    return {"municipio": mun, "direccion": dire, "persona": per, "paciente": pac}


def outcomes(resolved: DataFrame) -> DataFrame:
    status = F.create_map(*[x for k, v in STATUS.items() for x in (F.lit(k), F.lit(v))])
    ok = F.col("error").isNull()
    return resolved.select(
        "request_id",
        F.when(ok, F.element_at(status, F.col("paso"))).alias("estatus"), "error",
        F.when(ok & F.col("paso").isin(3, 5, 6, 8), F.col("id_persona")).alias("id_persona"),
        F.when(ok & F.col("paso").isin(3, 5, 6, 8), F.col("new_pac")).alias("id_paciente"))


def validate_new_rows(t: Tables, rows: dict[str, DataFrame]) -> DataFrame:
    """Key and reference violations of the new rows against stored and new rows (empty when valid).

    Every check starts from the new rows' keys and meets the stored keys
    through inner joins, which adaptive execution can run by broadcasting the
    (small) new side, so the stored key columns are filtered where they lie
    instead of being shuffled.
    """
    checks = []
    stored_keys = {"direccion": t.direccion.select("id_direccion"), "persona": t.persona.select("id_persona"),
                   "paciente": t.paciente.select("id_paciente")}
    for table, key in [("direccion", "id_direccion"), ("persona", "id_persona"), ("paciente", "id_paciente")]:
        new = rows[table].select(key)
        clash = new.join(stored_keys[table], key).select(key).union(
            new.groupBy(key).count().filter(F.col("count") > 1).select(key))
        checks.append(clash.select(F.lit(f"{table}.{key}").alias("regla"), F.col(key).alias("id")))
    parents = {
        "id_municipio": (t.catalogo.filter(F.col("catalogo") == "municipio").select(F.col("clave").alias("k")),
                         rows["municipio"].select(F.col("clave").alias("k"))),
        "id_direccion": (t.direccion.select(F.col("id_direccion").alias("k")),
                         rows["direccion"].select(F.col("id_direccion").alias("k"))),
        "id_persona": (t.persona.select(F.col("id_persona").alias("k")),
                       rows["persona"].select(F.col("id_persona").alias("k"))),
    }
    for table, col in [("direccion", "id_municipio"), ("persona", "id_direccion"), ("paciente", "id_persona")]:
        refs = rows[table].select(F.col(col).alias("k")).filter(F.col("k").isNotNull()).distinct()
        stored, created = parents[col]
        found = refs.join(stored, "k").select("k").union(refs.join(created, "k").select("k")).distinct()
        orphan = refs.join(found, "k", "left_anti")
        checks.append(orphan.select(F.lit(f"{table}.{col}").alias("regla"), F.col("k").alias("id")))
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def write_new_rows(t: Tables, rows: dict[str, DataFrame], output: str) -> None:
    """Write the new rows of each table to ``<output>/<table>``, parents first, once all of them are found valid."""
    bad = validate_new_rows(t, rows).limit(20).collect()
    if bad:
        raise ValueError(f"new rows break keys or references: {bad}")
    for table in ["municipio", "direccion", "persona", "paciente"]:
        rows[table].write.mode("overwrite").parquet(os.path.join(output, table))


def register_batch(spark: SparkSession, source, requests: DataFrame | None = None,
                   output: str | None = None) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Register a batch of requests; write new rows parents first under ``output``.

    Returns (outcomes, new rows per table).  New rows are validated against
    stored and new keys before anything is written; each table goes to its
    own folder ``<output>/<table>``, overwritten on a rerun, so a rerun after
    a stop writes no row twice.  Without ``output`` nothing is written.
    """
    t = as_tables(spark, source)
    reqs = requests if requests is not None else t.solicitud_paciente
    resolved = stored(resolve(t, classify_batch(t, reqs)), "resolved")
    rows = new_rows(resolved)
    result = outcomes(resolved)
    if output is not None:
        write_new_rows(t, rows, output)
        result.write.mode("overwrite").parquet(os.path.join(output, "resultado"))
    return result, rows


def register_patients(spark: SparkSession, source, output: str | None = None) -> DataFrame:
    """Process every registration request in request order; write the created rows.

    Without ``output`` the rows go to a new folder under the shared
    checkpoint folder.
    """
    out = output or scratch_path(spark, "registro")
    register_batch(spark, source, output=out)
    return spark.read.parquet(os.path.join(out, "resultado"))


def registration_new_rows(spark: SparkSession, source) -> DataFrame:
    """Every row bulk registration creates: table, new id, creating request and parent id."""
    _, rows = register_batch(spark, source)
    return (rows["municipio"].select(F.lit("municipio").alias("tabla"), F.col("clave").alias("id"),
                                     "request_id", F.col("padre").alias("id_padre"))
            .unionByName(rows["direccion"].select(F.lit("direccion").alias("tabla"), F.col("id_direccion").alias("id"),
                                                  "request_id", F.col("id_municipio").alias("id_padre")))
            .unionByName(rows["persona"].select(F.lit("persona").alias("tabla"), F.col("id_persona").alias("id"),
                                                "request_id", F.col("id_direccion").alias("id_padre")))
            .unionByName(rows["paciente"].select(F.lit("paciente").alias("tabla"), F.col("id_paciente").alias("id"),
                                                 "request_id", F.col("id_persona").alias("id_padre"))))


def register_classify(spark: SparkSession, source) -> DataFrame:
    """Step each request reaches against the stored tables alone, with the deciding match count."""
    t = as_tables(spark, source)
    d = enrich_requests(t, t.solicitud_paciente)
    # An ambiguous lookup still names the step it decides.
    curp_hit = F.col("curp").isNotNull() & (F.col("s_curp_n") > 0)
    paso = (F.when(curp_hit, 1).when(F.col("blood_n") == 0, 2).when(F.col("s_per_n") >= 1, 3)
            .when(F.col("gen_n") == 0, 4)
            .when((F.col("s_mun_n") >= 1) & (F.col("s_addr_n") >= 1), 5)
            .when(F.col("s_mun_n") >= 1, 6).when(F.col("est_n") == 0, 7).otherwise(8))
    n = (F.when(paso == 1, F.col("s_curp_n")).when(paso == 3, F.col("s_per_n"))
         .when(paso == 5, F.greatest("s_mun_n", "s_addr_n")).when(paso == 6, F.col("s_mun_n")).otherwise(0))
    return d.select("request_id", paso.alias("paso"), n.cast("bigint").alias("n_matches"))


REGISTER_CLASSIFY_SQL = """
WITH r AS (SELECT * FROM solicitud_paciente),
x AS (SELECT r.request_id,
  (SELECT count(*) FROM paciente p WHERE lower(p.curp) = lower(r.curp)) AS nc,
  (SELECT count(*) FROM catalogo c WHERE c.catalogo = 'tiposangre' AND c.etiqueta = r.tiposangre) AS nb,
  (SELECT count(*) FROM persona p WHERE p.nombre = r.nombre AND p.paterno = r.paterno AND p.materno = r.materno
     AND p.nacimiento = r.nacimiento) AS np,
  (SELECT count(*) FROM catalogo c WHERE c.catalogo = 'genero' AND c.etiqueta = r.genero) AS ng,
  (SELECT count(*) FROM catalogo c WHERE c.catalogo = 'municipio' AND c.etiqueta = r.municipio) AS nm,
  (SELECT count(*) FROM direccion d WHERE d.calle = r.calle AND d.cpostal = r.cpostal
     AND d.numerocalle = r.numerocalle) AS na,
  (SELECT count(*) FROM catalogo c WHERE c.catalogo = 'estado' AND c.etiqueta = r.estado) AS ne
  FROM r)
SELECT request_id,
  CASE WHEN nc > 0 THEN 1 WHEN nb = 0 THEN 2 WHEN np >= 1 THEN 3 WHEN ng = 0 THEN 4
       WHEN nm >= 1 AND na >= 1 THEN 5 WHEN nm >= 1 THEN 6 WHEN ne = 0 THEN 7 ELSE 8 END AS paso,
  CAST(CASE WHEN nc > 0 THEN nc WHEN nb = 0 THEN 0 WHEN np >= 1 THEN np WHEN ng = 0 THEN 0
       WHEN nm >= 1 AND na >= 1 THEN greatest(nm, na) WHEN nm >= 1 THEN nm ELSE 0 END AS BIGINT) AS n_matches
FROM x
"""


def key_assign_requests(spark: SparkSession, source) -> DataFrame:
    """Dense new person ids for every request in request order, after the largest stored id."""
    t = as_tables(spark, source)
    base = t.persona.agg(F.coalesce(F.max("id_persona"), F.lit(0)).alias("_base"))
    numbered = dense_positions(t.solicitud_paciente.select("request_id"), [F.asc("request_id")], col="_pos")
    return numbered.crossJoin(F.broadcast(base)).select(
        "request_id", (F.col("_pos") + F.col("_base")).alias("new_id"))


KEY_ASSIGN_REQUESTS_SQL = """
SELECT request_id, CAST((SELECT coalesce(max(id_persona), 0) FROM persona)
  + row_number() OVER (ORDER BY request_id) AS BIGINT) AS new_id
FROM solicitud_paciente
"""


def _created(spark: SparkSession, source, table: str) -> DataFrame:
    _, rows = register_batch(spark, source)
    return rows[table]


def register_municipalities(spark: SparkSession, source) -> DataFrame:
    """New catalogue municipality rows bulk registration creates (get-or-create by name), with their request."""
    return _created(spark, source, "municipio")


def register_addresses(spark: SparkSession, source) -> DataFrame:
    """New address rows bulk registration creates (get-or-create by street, postcode and number)."""
    return _created(spark, source, "direccion")


def register_persons(spark: SparkSession, source) -> DataFrame:
    """New person rows bulk registration creates (get-or-create by three names and birth date)."""
    return _created(spark, source, "persona")


def register_patient_rows(spark: SparkSession, source) -> DataFrame:
    """New patient rows bulk registration creates, with the CURP upper-cased."""
    return _created(spark, source, "paciente")
