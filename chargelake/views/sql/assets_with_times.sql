SELECT * REPLACE (
    read_time(installdate) AS installdate, read_time(purchasedate) AS purchasedate,
    read_time(lastmodifieddate) AS lastmodifieddate
)
FROM assets
