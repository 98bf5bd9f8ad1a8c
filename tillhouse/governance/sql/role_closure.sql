-- Every role that each role inherits. No shortest path has more links than the table.
WITH RECURSIVE walks(role_name, inherited_role, depth) AS (
    SELECT name, name, 0 FROM (SELECT unnest([parent_role, child_role]) AS name FROM role_edges)
    UNION
    SELECT role_name, child_role, depth + 1 FROM walks JOIN role_edges ON parent_role = inherited_role
    WHERE depth < (SELECT count(*) FROM role_edges)
)
SELECT role_name, inherited_role, min(depth) AS depth FROM walks GROUP BY ALL
