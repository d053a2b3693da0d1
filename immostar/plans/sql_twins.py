"""DuckDB twins of the listing queries, used as independent checks.

Each constant states, in plain SQL over the tables ``annonces_brutes``,
``annonces_propres`` and ``alias_villes`` (registered as views), what the
Spark query of the same name returns. The Spark code is written for scale
(partial aggregation, bucketed quantiles, range-partitioned keys); these are
written for clarity, so a disagreement points at a misreading in one of them.
Approximate and learned queries have no twin.
"""

from __future__ import annotations

from immostar.functions.text import NA_TOKENS

# ---------------------------------------------------------------- shared fragments

NA_LIST = ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS)
PLAIN_DECIMAL_RE = r"-?[0-9]+(\.[0-9]+)?"
YMD_RE = "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
# Unicode white space as Java's (?U)\s sees it.
WS_CLASS = r"[\t\n\x{0B}\f\r\x{85}\p{Z}]"


def _na(c: str) -> str:
    return f"CASE WHEN {c} IN ({NA_LIST}) THEN NULL ELSE {c} END"


def _num(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '{PLAIN_DECIMAL_RE}') THEN CAST({c} AS DOUBLE) END"


def _ymd(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '{YMD_RE}') THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END"


def _norm(c: str) -> str:
    return f"lower(regexp_replace({c}, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g'))"


def _rnd(c: str) -> str:
    return f"CAST(round_even({c}, 0) AS BIGINT)"


TITLE_TYPE = """CASE
    WHEN contains(lower({t}), 'appartement') THEN 'Appartement'
    WHEN contains(lower({t}), 'villa') THEN 'Villa'
    WHEN contains(lower({t}), 'bureau') THEN 'Bureau'
    WHEN contains(lower({t}), 'terrain') THEN 'Terrain'
    WHEN contains(lower({t}), 'duplex') THEN 'Duplex'
  END"""

TEXT_COLS = ("annonce_id", "date_publication", "titre", "ville", "quartier", "type_bien", "transaction")
NUM_COLS = ("prix", "surface", "nb_chambres", "nb_salles_bain", "etage", "annee_construction")
LISTING_COLS = ", ".join(TEXT_COLS + NUM_COLS)

RAW_TYPED_CTE = (
    "raw_typed AS (SELECT "
    + ", ".join(f"{_na(c)} AS {c}" for c in TEXT_COLS)
    + ", "
    + ", ".join(f"{_num(c)} AS {c}" for c in NUM_COLS)
    + ", fichier, ligne, recu_le FROM annonces_brutes)"
)

STAGED_CTE = f"""staged AS (
  SELECT {LISTING_COLS} FROM (
    SELECT *, row_number() OVER (PARTITION BY annonce_id ORDER BY recu_le, fichier, ligne) AS rn
    FROM raw_typed) WHERE rn = 1)"""

TYPED_CTE = f"""typed AS (
  SELECT s.annonce_id,
    {_ymd('s.date_publication')} AS date_publication,
    s.titre,
    CASE WHEN s.ville IS NULL THEN NULL ELSE coalesce(a.ville, {_norm('s.ville')}) END AS ville,
    s.quartier, s.type_bien, s.transaction,
    {_rnd('s.prix')} AS prix, s.surface,
    {_rnd('s.nb_chambres')} AS nb_chambres, {_rnd('s.nb_salles_bain')} AS nb_salles_bain,
    {_rnd('s.etage')} AS etage, {_rnd('s.annee_construction')} AS annee_construction
  FROM staged s LEFT JOIN alias_villes a ON a.alias = {_norm('s.ville')})"""

TYPED_CHAIN = f"WITH {RAW_TYPED_CTE},\n{STAGED_CTE},\n{TYPED_CTE}"

# type filled, transaction filled, land zeros: the row-level fills.
ROW_FILLED_CTE = f"""t1 AS (
  SELECT annonce_id, date_publication, titre, ville, quartier,
    coalesce(type_bien, {TITLE_TYPE.format(t='titre')}) AS type_bien,
    coalesce(transaction, CASE WHEN prix <= 30000 THEN 'Location' WHEN prix > 30000 THEN 'Vente' END) AS transaction,
    prix, surface, nb_chambres, nb_salles_bain, etage, annee_construction
  FROM typed),
t2 AS (
  SELECT annonce_id, date_publication, titre, ville, quartier, type_bien, transaction, prix, surface,
    CASE WHEN type_bien = 'Terrain' AND nb_chambres IS NULL THEN 0 ELSE nb_chambres END AS nb_chambres,
    CASE WHEN type_bien = 'Terrain' AND nb_salles_bain IS NULL THEN 0 ELSE nb_salles_bain END AS nb_salles_bain,
    CASE WHEN type_bien = 'Terrain' AND etage IS NULL THEN 0 ELSE etage END AS etage,
    annee_construction
  FROM t1)"""

MODES_CTE = """modes AS (
  SELECT ville, quartier FROM (
    SELECT ville, quartier, row_number() OVER (PARTITION BY ville ORDER BY count(*) DESC, quartier) AS rn
    FROM typed WHERE quartier IS NOT NULL GROUP BY ville, quartier) WHERE rn = 1)"""

IMPUTED_CTE = f"""{ROW_FILLED_CTE},
{MODES_CTE},
mx AS (SELECT max(date_publication) AS d FROM typed),
rmeds AS (
  SELECT type_bien, quantile_cont(nb_chambres, 0.5) AS mc, quantile_cont(nb_salles_bain, 0.5) AS ms,
         quantile_cont(etage, 0.5) AS me
  FROM t2 GROUP BY type_bien),
ymeds AS (SELECT ville, type_bien, quantile_cont(annee_construction, 0.5) AS my FROM t2 GROUP BY ville, type_bien),
imputed AS (
  SELECT t2.annonce_id, coalesce(t2.date_publication, mx.d) AS date_publication, t2.titre, t2.ville,
    CASE WHEN t2.ville IS NULL THEN NULL ELSE coalesce(t2.quartier, modes.quartier, 'Unknown') END AS quartier,
    t2.type_bien, t2.transaction, t2.prix, t2.surface,
    CASE WHEN t2.type_bien IS NULL THEN NULL ELSE coalesce(t2.nb_chambres, {_rnd('r.mc')}) END AS nb_chambres,
    CASE WHEN t2.type_bien IS NULL THEN NULL ELSE coalesce(t2.nb_salles_bain, {_rnd('r.ms')}) END AS nb_salles_bain,
    CASE WHEN t2.type_bien IS NULL THEN NULL ELSE coalesce(t2.etage, {_rnd('r.me')}) END AS etage,
    CASE WHEN t2.ville IS NULL OR t2.type_bien IS NULL THEN NULL
         ELSE coalesce(t2.annee_construction, {_rnd('y.my')}) END AS annee_construction
  FROM t2 CROSS JOIN mx
  LEFT JOIN modes ON modes.ville = t2.ville
  LEFT JOIN rmeds r ON r.type_bien = t2.type_bien
  LEFT JOIN ymeds y ON y.ville = t2.ville AND y.type_bien = t2.type_bien),
cleaned AS (
  SELECT * FROM imputed
  WHERE surface >= 30 AND nb_chambres <= 10 AND nb_salles_bain <= 6 AND prix <= 20000000)"""


def _features_cte(src: str) -> str:
    return f"""features AS (
  SELECT annonce_id, date_publication, titre, {_na('ville')} AS ville, quartier, type_bien, transaction,
    prix, surface, nb_chambres, nb_salles_bain, etage, annee_construction,
    CASE WHEN surface <> 0 THEN {_rnd('prix / surface')} END AS prix_m2,
    2025 - annee_construction AS age_bien,
    CASE WHEN prix > 0 AND prix <= 300000 THEN 'Economique'
         WHEN prix > 300000 AND prix <= 1000000 THEN 'Moyen'
         WHEN prix > 1000000 AND prix <= 3000000 THEN 'Haut Standing'
         WHEN prix > 3000000 THEN 'Luxe' END AS categorie_prix,
    CASE WHEN surface > 0 AND surface <= 80 THEN 'Petit'
         WHEN surface > 80 AND surface <= 150 THEN 'Moyen'
         WHEN surface > 150 THEN 'Grand' END AS categorie_surface,
    CAST(year(date_publication) AS INTEGER) AS annee_publication,
    CAST(month(date_publication) AS INTEGER) AS mois_publication,
    CAST(quarter(date_publication) AS INTEGER) AS trimestre_publication
  FROM {src})"""


FEATURES_CHAIN = "WITH " + _features_cte("annonces_propres")

STAR_CTES = """dim_date AS (
  SELECT CAST(row_number() OVER (ORDER BY date_publication ASC NULLS LAST) AS BIGINT) AS date_id,
    date_publication, CAST(year(date_publication) AS INTEGER) AS annee_publication,
    CAST(month(date_publication) AS INTEGER) AS mois_publication,
    CAST(quarter(date_publication) AS INTEGER) AS trimestre_publication
  FROM (SELECT DISTINCT date_publication FROM features)),
dim_location AS (
  SELECT CAST(row_number() OVER (ORDER BY ville ASC NULLS LAST, quartier ASC NULLS LAST) AS BIGINT) AS location_id,
    ville, quartier
  FROM (SELECT DISTINCT ville, quartier FROM features)),
dim_bien AS (
  SELECT CAST(row_number() OVER (ORDER BY type_bien ASC NULLS LAST, categorie_surface ASC NULLS LAST) AS BIGINT) AS bien_id,
    type_bien, categorie_surface
  FROM (SELECT DISTINCT type_bien, categorie_surface FROM features)),
dim_transaction AS (
  SELECT CAST(row_number() OVER (ORDER BY transaction ASC NULLS LAST, categorie_prix ASC NULLS LAST) AS BIGINT) AS transaction_id,
    transaction, categorie_prix
  FROM (SELECT DISTINCT transaction, categorie_prix FROM features)),
fact AS (
  SELECT f.annonce_id, f.prix, f.surface, f.prix_m2, f.nb_chambres, f.nb_salles_bain, f.etage, f.age_bien,
    d.date_id, l.location_id, b.bien_id, t.transaction_id
  FROM features f
  LEFT JOIN dim_date d ON d.date_publication IS NOT DISTINCT FROM f.date_publication
  LEFT JOIN dim_location l ON l.ville IS NOT DISTINCT FROM f.ville AND l.quartier IS NOT DISTINCT FROM f.quartier
  LEFT JOIN dim_bien b ON b.type_bien IS NOT DISTINCT FROM f.type_bien
                      AND b.categorie_surface IS NOT DISTINCT FROM f.categorie_surface
  LEFT JOIN dim_transaction t ON t.transaction IS NOT DISTINCT FROM f.transaction
                      AND t.categorie_prix IS NOT DISTINCT FROM f.categorie_prix)"""

STAR_CHAIN = FEATURES_CHAIN + ",\n" + STAR_CTES


def _describe(src: str) -> str:
    return f"""SELECT transaction, count(prix) AS n, avg(CAST(prix AS DOUBLE)) AS moyenne,
  stddev_samp(CAST(prix AS DOUBLE)) AS ecart_type, min(prix) AS minimum,
  CAST(quantile_cont(prix, 0.25) AS DOUBLE) AS q25, CAST(quantile_cont(prix, 0.5) AS DOUBLE) AS q50,
  CAST(quantile_cont(prix, 0.75) AS DOUBLE) AS q75, max(prix) AS maximum
FROM {src} WHERE transaction IS NOT NULL GROUP BY transaction"""


def _profile(table: str, cols_types: tuple[tuple[str, str], ...]) -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{c}' AS colonne, '{t}' AS type, CAST(count({c}) AS BIGINT) AS non_nuls, "
        f"CAST(count(*) AS BIGINT) AS n_lignes FROM {table}"
        for c, t in cols_types
    )


# ---------------------------------------------------------------- raw deliveries

READ_RAW_LISTINGS = f"WITH {RAW_TYPED_CTE} SELECT * FROM raw_typed"

STAGE_LISTINGS = f"WITH {RAW_TYPED_CTE},\n{STAGED_CTE} SELECT * FROM staged"

COUNT_DUPLICATE_LISTING_IDS = """SELECT CAST(count(*) AS BIGINT) AS n_lignes,
  CAST((SELECT count(*) FROM (SELECT DISTINCT annonce_id FROM annonces_brutes)) AS BIGINT) AS n_ids,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT annonce_id FROM annonces_brutes)) AS BIGINT) AS n_doublons
FROM annonces_brutes"""

CHECK_LISTING_PRIMARY_KEY = """SELECT annonce_id, CAST(count(*) AS BIGINT) AS n FROM annonces_brutes
GROUP BY annonce_id HAVING count(*) > 1 OR annonce_id IS NULL"""

PROFILE_RAW_COLUMNS = _profile(
    "annonces_brutes",
    tuple((c, "string") for c in TEXT_COLS + NUM_COLS) + (("fichier", "string"), ("ligne", "bigint"), ("recu_le", "timestamp")),
)

CATEGORICAL_DOMAINS = """SELECT 'ville' AS colonne, ville AS valeur FROM annonces_brutes
UNION SELECT 'type_bien', type_bien FROM annonces_brutes
UNION SELECT 'transaction', transaction FROM annonces_brutes"""

DISTINCT_LISTING_ROWS = f"SELECT {LISTING_COLS}, CAST(count(*) AS BIGINT) AS n FROM annonces_brutes GROUP BY ALL"

NORMALIZE_CITY_NAMES = f"""SELECT v.ville,
  CASE WHEN v.ville IS NULL THEN NULL ELSE coalesce(a.ville, {_norm('v.ville')}) END AS ville_normalisee
FROM (SELECT DISTINCT ville FROM annonces_brutes) v LEFT JOIN alias_villes a ON a.alias = {_norm('v.ville')}"""

PARSE_PUBLICATION_DATES = f"""SELECT date_publication, {_ymd('date_publication')} AS date
FROM (SELECT DISTINCT date_publication FROM annonces_brutes)"""

COERCE_NUMERIC_FIELDS = "\nUNION ALL ".join(
    f"SELECT '{c}' AS colonne, texte, {_rnd(_num('texte'))} AS valeur "
    f"FROM (SELECT DISTINCT {c} AS texte FROM annonces_brutes)"
    for c in ("prix", "nb_chambres", "nb_salles_bain", "etage", "annee_construction")
)

TYPE_FROM_TITLE = f"""SELECT titre, {TITLE_TYPE.format(t='titre')} AS type_bien
FROM (SELECT DISTINCT titre FROM annonces_brutes)"""

TYPE_LISTINGS = f"{TYPED_CHAIN} SELECT * FROM typed"

FILL_PUBLICATION_DATES = f"""{TYPED_CHAIN}
SELECT annonce_id, coalesce(date_publication, (SELECT max(date_publication) FROM typed)) AS date_publication FROM typed"""

FILL_DISTRICT_BY_CITY_MODE = f"""{TYPED_CHAIN},
{MODES_CTE}
SELECT t.annonce_id, t.ville,
  CASE WHEN t.ville IS NULL THEN NULL ELSE coalesce(t.quartier, m.quartier, 'Unknown') END AS quartier
FROM typed t LEFT JOIN modes m ON m.ville = t.ville"""

FILL_TYPE_FROM_TITLE = f"""{TYPED_CHAIN}
SELECT annonce_id, coalesce(type_bien, {TITLE_TYPE.format(t='titre')}) AS type_bien FROM typed"""

FILL_TRANSACTION_BY_PRICE = f"""{TYPED_CHAIN}
SELECT annonce_id, prix,
  coalesce(transaction, CASE WHEN prix <= 30000 THEN 'Location' WHEN prix > 30000 THEN 'Vente' END) AS transaction
FROM typed"""

FILL_TERRAIN_ZERO_ROOMS = f"""{TYPED_CHAIN},
{ROW_FILLED_CTE}
SELECT annonce_id, type_bien, nb_chambres, nb_salles_bain, etage FROM t2"""

FILL_ROOMS_BY_TYPE_MEDIAN = f"""{TYPED_CHAIN},
{ROW_FILLED_CTE},
rmeds AS (
  SELECT type_bien, quantile_cont(nb_chambres, 0.5) AS mc, quantile_cont(nb_salles_bain, 0.5) AS ms,
         quantile_cont(etage, 0.5) AS me
  FROM t2 GROUP BY type_bien)
SELECT t2.annonce_id, t2.type_bien,
  CASE WHEN t2.type_bien IS NULL THEN NULL ELSE coalesce(t2.nb_chambres, {_rnd('r.mc')}) END AS nb_chambres,
  CASE WHEN t2.type_bien IS NULL THEN NULL ELSE coalesce(t2.nb_salles_bain, {_rnd('r.ms')}) END AS nb_salles_bain,
  CASE WHEN t2.type_bien IS NULL THEN NULL ELSE coalesce(t2.etage, {_rnd('r.me')}) END AS etage
FROM t2 LEFT JOIN rmeds r ON r.type_bien = t2.type_bien"""

FILL_BUILD_YEAR_BY_CITY_TYPE_MEDIAN = f"""{TYPED_CHAIN},
{ROW_FILLED_CTE},
ymeds AS (SELECT ville, type_bien, quantile_cont(annee_construction, 0.5) AS my FROM t1 GROUP BY ville, type_bien)
SELECT t1.annonce_id, t1.ville, t1.type_bien,
  CASE WHEN t1.ville IS NULL OR t1.type_bien IS NULL THEN NULL
       ELSE coalesce(t1.annee_construction, {_rnd('y.my')}) END AS annee_construction
FROM t1 LEFT JOIN ymeds y ON y.ville = t1.ville AND y.type_bien = t1.type_bien"""

FILTER_LISTING_BOUNDS = f"""{TYPED_CHAIN}
SELECT annonce_id, prix, surface, nb_chambres, nb_salles_bain FROM typed
WHERE surface >= 30 AND nb_chambres <= 10 AND nb_salles_bain <= 6 AND prix <= 20000000"""

REPLACE_OUTLIERS_WITH_GROUP_MEDIAN = f"""{TYPED_CHAIN},
meds AS (
  SELECT ville, type_bien, quantile_cont(prix, 0.5) AS mp, quantile_cont(nb_chambres, 0.5) AS mc,
         quantile_cont(nb_salles_bain, 0.5) AS ms
  FROM typed WHERE ville IS NOT NULL AND type_bien IS NOT NULL GROUP BY ville, type_bien)
SELECT t.annonce_id,
  CASE WHEN t.prix > 20000000 THEN {_rnd('m.mp')} ELSE t.prix END AS prix,
  CASE WHEN t.nb_chambres > 10 THEN {_rnd('m.mc')} ELSE t.nb_chambres END AS nb_chambres,
  CASE WHEN t.nb_salles_bain > 6 THEN {_rnd('m.ms')} ELSE t.nb_salles_bain END AS nb_salles_bain
FROM typed t LEFT JOIN meds m ON m.ville = t.ville AND m.type_bien = t.type_bien"""

RAW_PRICE_STATS_BY_TRANSACTION = f"{TYPED_CHAIN}\n" + _describe("typed")

OUTLIER_TREATMENT_COMPARISON = f"""{TYPED_CHAIN},
meds AS (
  SELECT ville, type_bien, quantile_cont(prix, 0.5) AS mp, quantile_cont(nb_chambres, 0.5) AS mc,
         quantile_cont(nb_salles_bain, 0.5) AS ms
  FROM typed WHERE ville IS NOT NULL AND type_bien IS NOT NULL GROUP BY ville, type_bien),
r AS (
  SELECT CAST(t.prix AS DOUBLE) AS p, CAST(t.nb_chambres AS DOUBLE) AS c, CAST(t.nb_salles_bain AS DOUBLE) AS s,
    CAST(CASE WHEN t.prix > 20000000 THEN {_rnd('m.mp')} ELSE t.prix END AS DOUBLE) AS rp,
    CAST(CASE WHEN t.nb_chambres > 10 THEN {_rnd('m.mc')} ELSE t.nb_chambres END AS DOUBLE) AS rc,
    CAST(CASE WHEN t.nb_salles_bain > 6 THEN {_rnd('m.ms')} ELSE t.nb_salles_bain END AS DOUBLE) AS rs
  FROM typed t LEFT JOIN meds m ON m.ville = t.ville AND m.type_bien = t.type_bien),
long AS (
  SELECT 'prix' AS colonne, CAST(20000000 AS DOUBLE) AS limite, p AS v, rp AS rv FROM r
  UNION ALL SELECT 'nb_chambres', CAST(10 AS DOUBLE), c, rc FROM r
  UNION ALL SELECT 'nb_salles_bain', CAST(6 AS DOUBLE), s, rs FROM r)
SELECT colonne, limite, CAST(count(v) AS BIGINT) AS n_valeurs, CAST(count(*) FILTER (WHERE v > limite) AS BIGINT) AS n_hors_limite,
  avg(v) AS moyenne_brute, avg(v) FILTER (WHERE v <= limite) AS moyenne_sans_hors_limite, avg(rv) AS moyenne_remplacee
FROM long GROUP BY colonne, limite"""

CLEAN_LISTINGS = f"""{TYPED_CHAIN},
{IMPUTED_CTE}
SELECT * FROM cleaned"""

LISTINGS_TO_STAR = f"""{TYPED_CHAIN},
{IMPUTED_CTE},
{_features_cte('cleaned')},
{STAR_CTES}
SELECT * FROM fact"""

# ---------------------------------------------------------------- cleaned listings

ENGINEER_FEATURES = f"{FEATURES_CHAIN} SELECT * FROM features"

BUILD_DIM_DATE = f"{STAR_CHAIN} SELECT * FROM dim_date"
BUILD_DIM_LOCATION = f"{STAR_CHAIN} SELECT * FROM dim_location"
BUILD_DIM_BIEN = f"{STAR_CHAIN} SELECT * FROM dim_bien"
BUILD_DIM_TRANSACTION = f"{STAR_CHAIN} SELECT * FROM dim_transaction"
BUILD_FACT_ANNONCES = f"{STAR_CHAIN} SELECT * FROM fact"
LOAD_STAR_SCHEMA = BUILD_FACT_ANNONCES

PROFILE_CLEAN_COLUMNS = _profile(
    "annonces_propres",
    (
        ("annonce_id", "string"),
        ("date_publication", "date"),
        ("titre", "string"),
        ("ville", "string"),
        ("quartier", "string"),
        ("type_bien", "string"),
        ("transaction", "string"),
        ("prix", "bigint"),
        ("surface", "double"),
        ("nb_chambres", "bigint"),
        ("nb_salles_bain", "bigint"),
        ("etage", "bigint"),
        ("annee_construction", "bigint"),
    ),
)

CITY_VALUE_COUNTS = """SELECT ville, CAST(count(*) AS BIGINT) AS n FROM annonces_propres
WHERE ville IS NOT NULL GROUP BY ville"""

LATEST_LISTINGS_TOP30 = """SELECT CAST(row_number() OVER (ORDER BY date_publication DESC NULLS LAST, annonce_id) AS INTEGER) AS rang,
  annonce_id, date_publication, ville, type_bien, prix
FROM annonces_propres ORDER BY date_publication DESC NULLS LAST, annonce_id LIMIT 30"""

PRICE_STATS_BY_TRANSACTION = _describe("annonces_propres")

PRICE_QUANTILES_BY_TRANSACTION = "\nUNION ALL ".join(
    f"SELECT transaction, CAST({p} AS DOUBLE) AS probabilite, CAST(quantile_cont(prix, {p}) AS DOUBLE) AS prix "
    "FROM annonces_propres WHERE transaction IS NOT NULL GROUP BY transaction"
    for p in ("0.90", "0.95", "0.99")
)

IQR_LONG = """long AS (
  SELECT 'prix' AS colonne, CAST(prix AS DOUBLE) AS v FROM annonces_propres
  UNION ALL SELECT 'surface', CAST(surface AS DOUBLE) FROM annonces_propres
  UNION ALL SELECT 'nb_chambres', CAST(nb_chambres AS DOUBLE) FROM annonces_propres
  UNION ALL SELECT 'nb_salles_bain', CAST(nb_salles_bain AS DOUBLE) FROM annonces_propres),
q AS (SELECT colonne, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM long GROUP BY colonne),
b AS (SELECT colonne, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS borne_basse, q3 + 1.5 * (q3 - q1) AS borne_haute FROM q),
report AS (
  SELECT b.colonne, b.q1, b.q3, b.iqr, b.borne_basse, b.borne_haute,
    CAST(count(*) FILTER (WHERE l.v < b.borne_basse OR l.v > b.borne_haute) AS BIGINT) AS n_aberrants,
    CAST(count(*) AS BIGINT) AS n_lignes
  FROM long l JOIN b USING (colonne)
  GROUP BY b.colonne, b.q1, b.q3, b.iqr, b.borne_basse, b.borne_haute)"""

IQR_OUTLIER_REPORT = f"""WITH {IQR_LONG}
SELECT *, CASE WHEN n_lignes > 0 THEN CAST(100.0 AS DOUBLE) * n_aberrants / n_lignes END AS pct FROM report"""

IQR_OUTLIER_TOTAL = f"""WITH {IQR_LONG}
SELECT CAST(sum(n_aberrants) AS BIGINT) AS total, CAST(max(n_lignes) AS BIGINT) AS n_lignes,
  CAST(100.0 AS DOUBLE) * sum(n_aberrants) / max(n_lignes) AS pct FROM report"""

IQR_OUTLIER_ROWS = """WITH q AS (SELECT quantile_cont(CAST(prix AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(prix AS DOUBLE), 0.75) AS q3
                 FROM annonces_propres)
SELECT annonce_id, ville, type_bien, transaction, prix, surface FROM annonces_propres, q
WHERE prix < q1 - 1.5 * (q3 - q1) OR prix > q3 + 1.5 * (q3 - q1)"""

IQR_OUTLIERS_BY_CITY = """WITH g AS (
  SELECT ville, transaction, quantile_cont(CAST(prix AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(prix AS DOUBLE), 0.75) AS q3,
    CAST(count(*) AS BIGINT) AS n_lignes
  FROM annonces_propres WHERE ville IS NOT NULL AND transaction IS NOT NULL GROUP BY ville, transaction),
b AS (SELECT *, q1 - 1.5 * (q3 - q1) AS borne_basse, q3 + 1.5 * (q3 - q1) AS borne_haute FROM g)
SELECT b.ville, b.transaction, b.q1, b.q3, b.borne_basse, b.borne_haute,
  CAST((SELECT count(*) FROM annonces_propres p WHERE p.ville = b.ville AND p.transaction = b.transaction
        AND (p.prix < b.borne_basse OR p.prix > b.borne_haute)) AS BIGINT) AS n_aberrants,
  b.n_lignes
FROM b"""

MONTHLY_PRICE_M2_BY_CITY = f"""{FEATURES_CHAIN}
SELECT ville, annee_publication, mois_publication, transaction, CAST(count(*) AS BIGINT) AS n,
  CAST(quantile_cont(prix_m2, 0.5) AS DOUBLE) AS mediane_prix_m2, avg(CAST(prix_m2 AS DOUBLE)) AS moyenne_prix_m2
FROM features WHERE ville IS NOT NULL AND transaction IS NOT NULL AND prix_m2 IS NOT NULL
GROUP BY ville, annee_publication, mois_publication, transaction"""

DISTRICT_PRICE_M2_TOP10 = f"""{FEATURES_CHAIN},
d AS (
  SELECT ville, quartier, CAST(count(*) AS BIGINT) AS n, CAST(quantile_cont(prix_m2, 0.5) AS DOUBLE) AS mediane_prix_m2
  FROM features WHERE transaction = 'Vente' AND ville IS NOT NULL AND quartier IS NOT NULL AND prix_m2 IS NOT NULL
  GROUP BY ville, quartier),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY ville ORDER BY mediane_prix_m2 DESC, quartier) AS INTEGER) AS rang FROM d)
SELECT ville, rang, quartier, n, mediane_prix_m2 FROM r WHERE rang <= 10"""

RENTAL_YIELD_BY_DISTRICT = f"""{FEATURES_CHAIN},
d AS (
  SELECT ville, quartier,
    CAST(count(*) FILTER (WHERE transaction = 'Location') AS BIGINT) AS n_location,
    CAST(quantile_cont(prix_m2, 0.5) FILTER (WHERE transaction = 'Location') AS DOUBLE) AS loyer_m2,
    CAST(count(*) FILTER (WHERE transaction = 'Vente') AS BIGINT) AS n_vente,
    CAST(quantile_cont(prix_m2, 0.5) FILTER (WHERE transaction = 'Vente') AS DOUBLE) AS vente_m2
  FROM features WHERE ville IS NOT NULL AND quartier IS NOT NULL AND prix_m2 IS NOT NULL
  GROUP BY ville, quartier)
SELECT *, CAST(100.0 AS DOUBLE) * 12 * loyer_m2 / vente_m2 AS rendement_pct FROM d
WHERE n_location > 0 AND n_vente > 0 AND vente_m2 > 0"""

CITY_MARKET_SUMMARY = f"""{FEATURES_CHAIN}
SELECT ville,
  CAST(count(*) FILTER (WHERE transaction = 'Vente') AS BIGINT) AS n_vente,
  CAST(count(*) FILTER (WHERE transaction = 'Location') AS BIGINT) AS n_location,
  CAST(quantile_cont(prix, 0.5) FILTER (WHERE transaction = 'Vente') AS DOUBLE) AS prix_vente_median,
  CAST(quantile_cont(prix, 0.5) FILTER (WHERE transaction = 'Location') AS DOUBLE) AS loyer_median,
  CAST(quantile_cont(prix_m2, 0.5) FILTER (WHERE transaction = 'Vente') AS DOUBLE) AS vente_m2_median,
  CASE WHEN count(*) FILTER (WHERE transaction = 'Vente') > 0
       THEN CAST(100.0 AS DOUBLE) * count(*) FILTER (WHERE transaction = 'Vente' AND categorie_prix = 'Luxe')
            / count(*) FILTER (WHERE transaction = 'Vente') END AS part_luxe_pct
FROM features WHERE ville IS NOT NULL GROUP BY ville"""

PRICE_TIER_MIX_BY_CITY = f"""{FEATURES_CHAIN},
c AS (SELECT ville, categorie_prix, CAST(count(*) AS BIGINT) AS n FROM features
      WHERE transaction = 'Vente' AND ville IS NOT NULL GROUP BY ville, categorie_prix)
SELECT ville, categorie_prix, n, CAST(100.0 AS DOUBLE) * n / sum(n) OVER (PARTITION BY ville) AS part_pct FROM c"""

SURFACE_TIER_MIX_BY_TYPE = f"""{FEATURES_CHAIN},
c AS (SELECT type_bien, categorie_surface, CAST(count(*) AS BIGINT) AS n FROM features GROUP BY type_bien, categorie_surface)
SELECT type_bien, categorie_surface, n, CAST(100.0 AS DOUBLE) * n / sum(n) OVER (PARTITION BY type_bien) AS part_pct FROM c"""

LISTING_COUNTS_ROLLUP = f"""{FEATURES_CHAIN}
SELECT CAST(4 - grouping(annee_publication) - grouping(trimestre_publication) - grouping(type_bien)
            - grouping(transaction) AS INTEGER) AS niveau,
  annee_publication AS annee, trimestre_publication AS trimestre, type_bien, transaction,
  CAST(count(*) AS BIGINT) AS n, avg(CAST(prix AS DOUBLE)) AS prix_moyen
FROM features GROUP BY ROLLUP (annee_publication, trimestre_publication, type_bien, transaction)"""


# ---------------------------------------------------------------- raw quality


def _unreadable(c: str) -> str:
    if c == "date_publication":
        return f"({c} IS NOT NULL AND {c} NOT IN ({NA_LIST}) AND {_ymd(c)} IS NULL)"
    if c in NUM_COLS:
        return f"({c} IS NOT NULL AND {c} NOT IN ({NA_LIST}) AND NOT regexp_full_match({c}, '{PLAIN_DECIMAL_RE}'))"
    return "FALSE"


RAW_QUALITY_REPORT = "\nUNION ALL ".join(
    f"SELECT '{c}' AS colonne, CAST(count(*) AS BIGINT) AS n_lignes, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL OR {c} IN ({NA_LIST})) AS BIGINT) AS n_manquants, "
    f"CAST(count(*) FILTER (WHERE {_unreadable(c)}) AS BIGINT) AS n_illisibles FROM annonces_brutes"
    for c in TEXT_COLS + NUM_COLS
)

LINES_ONCE_CTE = f"""lines AS (
  SELECT fichier, ligne, {', '.join(f'min({c}) AS {c}' for c in TEXT_COLS + NUM_COLS)}, min(recu_le) AS recu_le
  FROM annonces_brutes GROUP BY fichier, ligne)"""

QUARANTINE_UNPARSEABLE_RAW_ROWS = f"""WITH {LINES_ONCE_CTE},
f AS (SELECT fichier, ligne, annonce_id, recu_le, {_unreadable('date_publication')} AS mauvaise_date,
        {_unreadable('prix')} AS mauvais_prix, {_unreadable('surface')} AS mauvaise_surface FROM lines)
SELECT * FROM f WHERE mauvaise_date OR mauvais_prix OR mauvaise_surface"""

FILE_DUPLICATE_REPORT = """WITH f AS (
  SELECT fichier, min(recu_le) AS recu_le, CAST(count(*) AS BIGINT) AS n_lignes_stockees,
    CAST(count(DISTINCT ligne) AS BIGINT) AS n_lignes, CAST(count(DISTINCT annonce_id) AS BIGINT) AS n_ids
  FROM annonces_brutes GROUP BY fichier),
p AS (SELECT DISTINCT fichier, recu_le, annonce_id FROM annonces_brutes),
seen AS (
  SELECT p.fichier, count(*) AS n FROM p
  WHERE EXISTS (SELECT 1 FROM p q WHERE q.annonce_id = p.annonce_id
                AND (q.recu_le < p.recu_le OR (q.recu_le = p.recu_le AND q.fichier < p.fichier)))
  GROUP BY p.fichier)
SELECT f.fichier, f.recu_le, f.n_lignes_stockees, f.n_lignes, f.n_ids, CAST(coalesce(seen.n, 0) AS BIGINT) AS n_ids_deja_vus
FROM f LEFT JOIN seen USING (fichier)"""

LATE_LISTING_REPORT = f"""WITH {LINES_ONCE_CTE},
x AS (
  SELECT CAST(date_trunc('month', CAST(timezone('UTC', recu_le) AS DATE)) AS DATE) AS mois_arrivee,
    datediff('day', {_ymd('date_publication')}, CAST(timezone('UTC', recu_le) AS DATE)) AS lag
  FROM lines)
SELECT mois_arrivee, CAST(count(*) AS BIGINT) AS n_lignes, CAST(count(lag) AS BIGINT) AS n_dates,
  CAST(count(*) FILTER (WHERE lag > 30) AS BIGINT) AS n_tardives, CAST(max(lag) AS INTEGER) AS retard_max
FROM x GROUP BY mois_arrivee"""

REPOST_PRICE_CHANGES = f"""WITH {LINES_ONCE_CTE},
p AS (SELECT annonce_id, recu_le, fichier, ligne, {_num('prix')} AS prix FROM lines WHERE {_num('prix')} IS NOT NULL),
s AS (
  SELECT *, lag(prix) OVER w AS prev,
    first_value(prix) OVER w2 AS fp, last_value(prix) OVER w2 AS lp,
    first_value(recu_le) OVER w2 AS fv, last_value(recu_le) OVER w2 AS lv
  FROM p
  WINDOW w AS (PARTITION BY annonce_id ORDER BY recu_le, fichier, ligne),
         w2 AS (PARTITION BY annonce_id ORDER BY recu_le, fichier, ligne
                ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
SELECT annonce_id, CAST(count(*) AS BIGINT) AS n_lignes, min(fp) AS premier_prix, min(lp) AS dernier_prix,
  CAST(count(*) FILTER (WHERE prev IS NOT NULL AND prev <> prix) AS BIGINT) AS n_changements,
  min(fv) AS premiere_vue, min(lv) AS derniere_vue
FROM s GROUP BY annonce_id HAVING count(*) >= 2"""

DISTRICT_PRICE_TREND_YOY = f"""{FEATURES_CHAIN},
y AS (
  SELECT ville, quartier, annee_publication AS annee, CAST(count(*) AS BIGINT) AS n,
    CAST(quantile_cont(prix_m2, 0.5) AS DOUBLE) AS mediane_prix_m2
  FROM features
  WHERE transaction = 'Vente' AND ville IS NOT NULL AND quartier IS NOT NULL
    AND annee_publication IS NOT NULL AND prix_m2 IS NOT NULL
  GROUP BY ville, quartier, annee_publication)
SELECT y.ville, y.quartier, y.annee, y.n, y.mediane_prix_m2, p.mediane_prix_m2 AS mediane_annee_precedente,
  CASE WHEN p.mediane_prix_m2 <> 0
       THEN CAST(100.0 AS DOUBLE) * (y.mediane_prix_m2 - p.mediane_prix_m2) / p.mediane_prix_m2 END AS variation_pct
FROM y LEFT JOIN y p ON p.ville = y.ville AND p.quartier = y.quartier AND p.annee = y.annee - 1"""

TWINS: dict[str, str] = {
    "read_raw_listings": READ_RAW_LISTINGS,
    "stage_listings": STAGE_LISTINGS,
    "count_duplicate_listing_ids": COUNT_DUPLICATE_LISTING_IDS,
    "check_listing_primary_key": CHECK_LISTING_PRIMARY_KEY,
    "profile_raw_columns": PROFILE_RAW_COLUMNS,
    "categorical_domains": CATEGORICAL_DOMAINS,
    "distinct_listing_rows": DISTINCT_LISTING_ROWS,
    "normalize_city_names": NORMALIZE_CITY_NAMES,
    "parse_publication_dates": PARSE_PUBLICATION_DATES,
    "coerce_numeric_fields": COERCE_NUMERIC_FIELDS,
    "type_from_title": TYPE_FROM_TITLE,
    "type_listings": TYPE_LISTINGS,
    "fill_publication_dates": FILL_PUBLICATION_DATES,
    "fill_district_by_city_mode": FILL_DISTRICT_BY_CITY_MODE,
    "fill_type_from_title": FILL_TYPE_FROM_TITLE,
    "fill_transaction_by_price": FILL_TRANSACTION_BY_PRICE,
    "fill_terrain_zero_rooms": FILL_TERRAIN_ZERO_ROOMS,
    "fill_rooms_by_type_median": FILL_ROOMS_BY_TYPE_MEDIAN,
    "fill_build_year_by_city_type_median": FILL_BUILD_YEAR_BY_CITY_TYPE_MEDIAN,
    "filter_listing_bounds": FILTER_LISTING_BOUNDS,
    "replace_outliers_with_group_median": REPLACE_OUTLIERS_WITH_GROUP_MEDIAN,
    "raw_price_stats_by_transaction": RAW_PRICE_STATS_BY_TRANSACTION,
    "outlier_treatment_comparison": OUTLIER_TREATMENT_COMPARISON,
    "clean_listings": CLEAN_LISTINGS,
    "engineer_features": ENGINEER_FEATURES,
    "load_star_schema": LOAD_STAR_SCHEMA,
    "listings_to_star": LISTINGS_TO_STAR,
    "build_dim_date": BUILD_DIM_DATE,
    "build_dim_location": BUILD_DIM_LOCATION,
    "build_dim_bien": BUILD_DIM_BIEN,
    "build_dim_transaction": BUILD_DIM_TRANSACTION,
    "build_fact_annonces": BUILD_FACT_ANNONCES,
    "profile_clean_columns": PROFILE_CLEAN_COLUMNS,
    "city_value_counts": CITY_VALUE_COUNTS,
    "latest_listings_top30": LATEST_LISTINGS_TOP30,
    "price_stats_by_transaction": PRICE_STATS_BY_TRANSACTION,
    "price_quantiles_by_transaction": PRICE_QUANTILES_BY_TRANSACTION,
    "iqr_outlier_report": IQR_OUTLIER_REPORT,
    "iqr_outlier_total": IQR_OUTLIER_TOTAL,
    "iqr_outlier_rows": IQR_OUTLIER_ROWS,
    "iqr_outliers_by_city": IQR_OUTLIERS_BY_CITY,
    "monthly_price_m2_by_city": MONTHLY_PRICE_M2_BY_CITY,
    "district_price_m2_top10": DISTRICT_PRICE_M2_TOP10,
    "rental_yield_by_district": RENTAL_YIELD_BY_DISTRICT,
    "city_market_summary": CITY_MARKET_SUMMARY,
    "price_tier_mix_by_city": PRICE_TIER_MIX_BY_CITY,
    "surface_tier_mix_by_type": SURFACE_TIER_MIX_BY_TYPE,
    "listing_counts_rollup": LISTING_COUNTS_ROLLUP,
    "district_price_trend_yoy": DISTRICT_PRICE_TREND_YOY,
    "raw_quality_report": RAW_QUALITY_REPORT,
    "quarantine_unparseable_raw_rows": QUARANTINE_UNPARSEABLE_RAW_ROWS,
    "file_duplicate_report": FILE_DUPLICATE_REPORT,
    "late_listing_report": LATE_LISTING_REPORT,
    "repost_price_changes": REPOST_PRICE_CHANGES,
}
