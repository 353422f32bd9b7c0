"""DuckDB reference queries for the experiments that do not use random sampling."""

from clusterframe.queries.inputs_sql import (
    ARCHIVE_CTES,
    class_means,
    lloyd_ctes,
    nearest,
)


def _class_agreement(standardized: bool) -> str:
    return f"""(
        WITH RECURSIVE chosen AS (SELECT label, {"x" if standardized else "raw"} AS x FROM vectors),
        seeds AS ({class_means("chosen", "label", 41)}),
        {lloyd_ctes("chosen", "seeds", 41, 1000)},
        cells AS (
            SELECT cluster_id, label, count(*) / sum(count(*)) OVER () AS p
            FROM {nearest("chosen", "fitted")} WHERE label IS NOT NULL GROUP BY cluster_id, label
        ),
        clusters AS (SELECT cluster_id, sum(p) AS pc, max(p) AS top FROM cells GROUP BY cluster_id),
        kinds AS (SELECT label, sum(p) AS pl FROM cells GROUP BY label),
        entropy AS (
            SELECT ((SELECT -sum(pc * ln(pc)) FROM clusters)
                    + (SELECT -sum(pl * ln(pl)) FROM kinds)) / 2
        )
        SELECT {standardized} AS standardized, (SELECT max(updates) FROM fitted) AS updates,
               (SELECT max(cost) FROM fitted) AS cost, (SELECT sum(top) FROM clusters) AS purity,
               if(count(*) = 1, 1, sum(p * ln(p / (pc * pl))) / (FROM entropy)) AS nmi
        FROM cells JOIN clusters USING (cluster_id) JOIN kinds USING (label)
    )"""


AGREEMENT_BY_SCALING = f"""
    WITH {ARCHIVE_CTES} {_class_agreement(True)} UNION ALL {_class_agreement(False)}
"""
