-- uses: payload_objects
, keys AS (SELECT unnest(['reviewId', 'userName', 'content', 'score', 'thumbsUpCount',
                          'reviewCreatedVersion', 'at', 'replyContent', 'repliedAt', 'appVersion']) AS key_name),
s AS (
  SELECT k.key_name, po.is_obj,
    CASE WHEN po.is_obj THEN json_type(po.payload, '$."' || k.key_name || '"') END AS kind
  FROM keys k CROSS JOIN po
)
SELECT key_name,
  count(*) FILTER (WHERE is_obj) AS objects,
  count(*) FILTER (WHERE is_obj AND kind IS NULL) AS absent,
  count(*) FILTER (WHERE is_obj AND kind = 'NULL') AS null_values,
  count(*) FILTER (WHERE is_obj AND kind <> 'NULL') AS present,
  count(*) FILTER (WHERE NOT is_obj) AS unreadable
FROM s GROUP BY key_name
