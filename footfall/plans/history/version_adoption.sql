WITH counts AS (
    SELECT dt, vc, count(*) AS devices,
        CASE WHEN regexp_full_match(vc, 'v[0-9]{1,9}\.[0-9]{1,9}\.[0-9]{1,9}')
            THEN try_cast(string_split(vc[2:], '.') AS INT[]) END AS numbers
    FROM device_days
    GROUP BY dt, vc
)
SELECT dt, this.vc, this.devices, this.devices / sum(other.devices) AS share,
    sum(other.devices) FILTER (other.numbers >= this.numbers) / sum(other.devices) AS share_at_least
FROM counts AS this JOIN counts AS other USING (dt)
GROUP BY dt, this.vc, this.devices
