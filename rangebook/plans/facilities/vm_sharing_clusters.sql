WITH RECURSIVE links AS (
    SELECT id_attack_scenario AS id, id_asset FROM vm_links
    WHERE id_attack_scenario IN (SELECT id FROM attack_scenarios)
        AND id_asset IN (SELECT id FROM vms)
),
ties AS (SELECT DISTINCT a.id, b.id AS other FROM links a JOIN links b USING (id_asset)),
reached AS (
    SELECT id, id AS origin FROM attack_scenarios
    WHERE id NOT IN (SELECT id FROM ties WHERE other < id)
    UNION SELECT other, origin FROM reached JOIN ties USING (id) WHERE other > origin
),
labelled AS (SELECT id, min(origin) AS cluster_id FROM reached GROUP BY id),
clusters AS (
    SELECT cluster_id, count(DISTINCT id) AS scenario_count, count(DISTINCT id_asset) AS vm_count
    FROM labelled LEFT JOIN links USING (id) GROUP BY cluster_id
)
SELECT id AS attack_scenario_id, clusters.* FROM labelled JOIN clusters USING (cluster_id)
