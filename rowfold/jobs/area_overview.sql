-- Keeps a register of the shops worth recommending, and reports on it by area.

DROP TABLE IF EXISTS shop_register;

CREATE TABLE shop_register (
    shop_id  TEXT PRIMARY KEY,
    area     TEXT,
    rating   INTEGER,
    bookings BIGINT NOT NULL,
    CHECK (bookings >= 0)
);

INSERT INTO shop_register
SELECT shop_id, area, rating, coalesce(bookings, 0)
FROM shops
LEFT JOIN (SELECT shop_id, count(DISTINCT reserve_id) AS bookings FROM reservations GROUP BY shop_id) USING (shop_id);

-- Some areas were typed with trailing spaces.
UPDATE shop_register SET area = rtrim(area) WHERE area LIKE '% ';

-- A shop without a rating stays.
DELETE FROM shop_register WHERE rating < 3 AND bookings = 0;

CREATE OR REPLACE VIEW area_residents (area, residents) AS
SELECT address, count(DISTINCT name) FROM addresses GROUP BY address;

SELECT area, shop_count, booking_count, best_rating, coalesce(residents, 0) AS resident_count
FROM (
    SELECT area, count(*) AS shop_count, sum(bookings) AS booking_count, max(rating) AS best_rating
    FROM shop_register
    GROUP BY area
)
LEFT JOIN area_residents USING (area);
