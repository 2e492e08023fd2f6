-- uses: counter_readings
WITH zeros AS (
    SELECT *, slot - to_minutes(15 * row_number() OVER (PARTITION BY id ORDER BY slot)) AS island
    FROM counter_readings
    WHERE volume = 0
),
spells AS (
    SELECT
        id,
        slot + INTERVAL 15 MINUTES AS first_slot,
        lead(slot) OVER (PARTITION BY id ORDER BY slot) - INTERVAL 15 MINUTES AS last_slot,
        'gap' AS kind
    FROM counter_readings
    UNION ALL
    SELECT id, min(slot), max(slot), 'stuck' FROM zeros GROUP BY id, island
)
SELECT *, date_diff('minute', first_slot, last_slot) // 15 + 1 AS slots
FROM spells
WHERE slots >= CASE kind WHEN 'gap' THEN 4 ELSE 8 END
