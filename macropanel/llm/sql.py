"""DuckDB equivalents of the corpus queries that can be fully expressed in SQL."""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id != v.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scored
QUALIFY rank <= 10
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), linked AS (
    SELECT *, CASE WHEN payload_bytes >= 100
        THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM linked
"""

_ASSIGN_CLUSTERS_CTE = """
assigned_{no} AS MATERIALIZED (
    SELECT vec_id, vector, cluster,
        list_sum([(vector[i] - centre[i]) * (vector[i] - centre[i]) FOR i IN range(1, 65)])::BIGINT
            AS distance
    FROM vectors, centroids_{no}
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY distance, cluster) = 1
)"""

_UPDATE_CENTROIDS_CTE = """
centroids_{next} AS MATERIALIZED (
    SELECT cluster, coalesce(mean, centre) AS centre
    FROM centroids_{no} LEFT JOIN (
        SELECT cluster, list(component ORDER BY i) AS mean
        FROM (
            SELECT cluster, i, floor(sum(vector[i]) / count(*))::BIGINT AS component
            FROM assigned_{no}, range(1, 65) components(i) GROUP BY ALL
        ) GROUP BY ALL
    ) USING (cluster)
)"""

_KMEANS_ITERATION_CTES = ",".join(
    f"{_ASSIGN_CLUSTERS_CTE},{_UPDATE_CENTROIDS_CTE}".format(no=i, next=i + 1)
    for i in range(10)
)

EMBEDDING_CLUSTERS = f"""
WITH vectors AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, vec_id,
        [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), centroids_0 AS (
    SELECT row_number() OVER (ORDER BY sha256('3:' || vec_id), vector)::INT - 1 AS cluster,
        vector AS centre
    FROM vectors QUALIFY cluster < 8
), {_KMEANS_ITERATION_CTES}, {_ASSIGN_CLUSTERS_CTE.format(no=10)}
SELECT vec_id, cluster, distance,
    sum(distance) OVER (PARTITION BY cluster)::BIGINT AS cluster_inertia,
    sum(distance) OVER ()::BIGINT AS inertia,
    sha256(array_to_string(centre, ',')) AS centroid_sha256
FROM assigned_10 JOIN centroids_10 USING (cluster)
"""
