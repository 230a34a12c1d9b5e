"""A plain, one-request-at-a-time model of patient registration, used as the test oracle.

It follows the registration steps for one request at a time over in-memory tables;
bulk registration on Spark must give the same outcomes, ids and rows.
"""

from __future__ import annotations

# Widths to which stored text is cut; only spaces can be beyond them.
STORED_WIDTHS = {"nombre": 30, "paterno": 30, "materno": 30, "calle": 30, "cpostal": 5, "etiqueta": 50, "curp": 18}
PERSON_WIDTHS = {"nombre": 30, "paterno": 30, "materno": 30, "correo": 40, "telefono": 10}


class Ambiguous(Exception):
    pass


class TooLong(Exception):
    pass


class Missing(Exception):
    pass


def _eq(a, b):
    return a is not None and b is not None and a == b


def _wide(v, n):
    return v is not None and len(v.rstrip(" ")) > n


def _one(rows):
    if len(rows) > 1:
        raise Ambiguous()
    return rows[0] if rows else None


def register_sequential(catalogo, direccion, persona, paciente, requests):
    """catalogo: list of (catalogo, clave, etiqueta, padre); the rest lists of dicts.

    Returns (outcomes by request_id, created rows as (tabla, id, request_id, id_padre)).
    """
    mun = [(c[1], c[2], c[3]) for c in catalogo if c[0] == "municipio"]
    labels = {lst: [(c[1], c[2]) for c in catalogo if c[0] == lst] for lst in ("tiposangre", "genero", "estado")}
    direccion = [dict(d) for d in direccion]
    persona = [dict(p) for p in persona]
    paciente = [dict(p) for p in paciente]
    out, created = {}, []
    for r in sorted(requests, key=lambda x: x["request_id"]):
        rid = r["request_id"]
        new = []
        try:
            curp = r["curp"]
            if curp is not None and any(p["curp"] is not None and p["curp"].lower() == curp.lower() for p in paciente):
                out[rid] = ("El paciente ya existe", None, None, None)
                continue
            blood = _one([k for k, e in labels["tiposangre"] if _eq(e, r["tiposangre"])])
            if blood is None:
                out[rid] = ("Tipo de sangre no valido", None, None, None)
                continue
            key = ("nombre", "paterno", "materno", "nacimiento")
            same = [p for p in persona if all(_eq(p[k], r[k]) for k in key)]
            id_pac = max([p["id_paciente"] for p in paciente], default=0) + 1
            if same:
                pid = _one(same)["id_persona"]
                if _wide(curp.upper() if curp else None, 18):
                    raise TooLong()
                new.append(("paciente", {"id_paciente": id_pac, "curp": curp.upper() if curp else None,
                                         "id_persona": pid}, pid))
            else:
                gen = _one([k for k, e in labels["genero"] if _eq(e, r["genero"])])
                if gen is None:
                    out[rid] = ("Genero no valido", None, None, None)
                    continue
                m = _one([k for k, e, _ in mun if _eq(e, r["municipio"])])
                pid = max([p["id_persona"] for p in persona], default=0) + 1
                if m is not None:
                    a = _one([d for d in direccion if all(_eq(d[k], r[k]) for k in ("calle", "cpostal", "numerocalle"))])
                    if a is not None:
                        did = a["id_direccion"]
                    else:
                        did = max([d["id_direccion"] for d in direccion], default=0) + 1
                        new.append(("direccion", {"id_direccion": did, "calle": r["calle"], "cpostal": r["cpostal"],
                                                  "numerocalle": r["numerocalle"]}, m))
                else:
                    est = _one([k for k, e in labels["estado"] if _eq(e, r["estado"])])
                    if est is None:
                        out[rid] = ("Estado no valido", None, None, None)
                        continue
                    m = max([k for k, _, _ in mun], default=0) + 1
                    new.append(("municipio", {"clave": m, "etiqueta": r["municipio"]}, est))
                    did = max([d["id_direccion"] for d in direccion], default=0) + 1
                    new.append(("direccion", {"id_direccion": did, "calle": r["calle"], "cpostal": r["cpostal"],
                                              "numerocalle": r["numerocalle"]}, m))
                new.append(("persona", {"id_persona": pid, **{k: r[k] for k in key}}, did))
                new.append(("paciente", {"id_paciente": id_pac, "curp": curp.upper() if curp else None,
                                         "id_persona": pid}, pid))
            for tabla, row, _ in new:
                if tabla == "municipio" and _wide(row["etiqueta"], 50):
                    raise TooLong()
                if tabla == "direccion" and (_wide(row["calle"], 30) or _wide(row["cpostal"], 5)):
                    raise TooLong()
                if tabla == "persona" and any(_wide(r[k], w) for k, w in PERSON_WIDTHS.items()):
                    raise TooLong()
                if tabla == "paciente" and _wide(row["curp"], 18):
                    raise TooLong()
            if any(tabla == "direccion" and row["cpostal"] is None for tabla, row, _ in new):
                raise Missing()
        except Ambiguous:
            out[rid] = (None, "ambiguous", None, None)
            continue
        except TooLong:
            out[rid] = (None, "too_long", None, None)
            continue
        except Missing:
            out[rid] = (None, "missing", None, None)
            continue
        for tabla, row, parent in new:
            row = {k: v[:STORED_WIDTHS[k]] if k in STORED_WIDTHS and v else v for k, v in row.items()}
            if tabla == "municipio":
                mun.append((row["clave"], row["etiqueta"], parent))
                created.append(("municipio", row["clave"], rid, parent))
            elif tabla == "direccion":
                direccion.append(row)
                created.append(("direccion", row["id_direccion"], rid, parent))
            elif tabla == "persona":
                persona.append(row)
                created.append(("persona", row["id_persona"], rid, parent))
            else:
                paciente.append(row)
                created.append(("paciente", row["id_paciente"], rid, parent))
        out[rid] = ("Insercion exitosa", None, new[-1][1]["id_persona"], new[-1][1]["id_paciente"])
    return out, created


def load_and_register(db_dir: str):
    """Run the model over the tables of one database folder (read with DuckDB)."""
    import duckdb

    con = duckdb.connect()

    def rows(sql):
        cur = con.execute(sql)
        names = [d[0] for d in cur.description]
        return [dict(zip(names, r)) for r in cur.fetchall()]

    cat = [tuple(r.values()) for r in rows(f"SELECT catalogo, clave, etiqueta, padre FROM '{db_dir}/catalogo.parquet'")]
    return register_sequential(
        cat,
        rows(f"SELECT id_direccion, calle, cpostal, numerocalle FROM '{db_dir}/direccion.parquet'"),
        rows(f"SELECT id_persona, nombre, paterno, materno, nacimiento FROM '{db_dir}/persona.parquet'"),
        rows(f"SELECT id_paciente, curp, id_persona FROM '{db_dir}/paciente.parquet'"),
        rows(f"SELECT * FROM '{db_dir}/solicitud_paciente.parquet'"))
