WITH moments AS (SELECT DISTINCT page, user_id, ts FROM app_logs WHERE user_id IS NOT NULL AND ts IS NOT NULL)
SELECT upgrade.user_id, upgrade.ts AS upgrade_ts, advert.ts AS advert_ts, upgrade.ts - advert.ts AS lag_ms
FROM moments AS upgrade
LEFT JOIN moments AS advert
    ON advert.page = 'Advert' AND advert.user_id = upgrade.user_id AND upgrade.ts - advert.ts BETWEEN 0 AND 1800000
WHERE upgrade.page = 'Upgrade'
