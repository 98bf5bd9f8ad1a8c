-- Each role's privileges per table, and whether it can reach the table.
-- uses: role_closure
WITH held AS (
    FROM role_grants
    UNION
    SELECT heir.role_name, privilege, scope, layer, granted_seq
    FROM role_closure heir JOIN role_grants given ON given.role_name = heir.inherited_role
),
uses AS (FROM held WHERE privilege = 'USAGE')
SELECT DISTINCT held.role_name, held.layer, table_name, held.privilege,
       EXISTS (FROM uses WHERE uses.role_name = held.role_name AND uses.scope = 'DATABASE')
       AND EXISTS (FROM uses WHERE uses.role_name = held.role_name AND uses.scope = 'SCHEMA'
                                   AND uses.layer = held.layer) AS has_usage
FROM held JOIN catalog_objects ON catalog_objects.layer = held.layer
WHERE held.scope = if(created_seq <= granted_seq, 'ALL_TABLES', 'FUTURE_TABLES')
