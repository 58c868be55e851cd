-- Hex digits as an exact unsigned number, built up bit by bit.
@unsigned = list_reduce(
    list_transform(string_split(unhex('00' || $1)::BIT::VARCHAR, ''), lambda digit: digit::BIGNUM),
    lambda so_far, digit: so_far + so_far + digit);

-- A word in two's complement: the constant is 2^256.
@signed = CASE WHEN ($1) < '8' THEN @unsigned($1) ELSE @unsigned($1)
    - '115792089237316195423570985008687907853269984665640564039457584007913129639936'::BIGNUM END;

@double = ($1)::VARCHAR::DOUBLE;

-- A node's quantity such as 0x1a, as decimal(38,0).
@quantity = try_cast(try_cast($1 AS UHUGEINT) AS DECIMAL(38, 0));

@address = '0x' || right($1, 40);

@is_zero_address = ($1) = '0x' || repeat('0', 40);

@is_address = regexp_full_match($1, '0x[0-9a-fA-F]{40}');

-- All whole words of hex data.
@words = regexp_extract_all(($1)[3:], '.{64}');

-- A word as an offset or a length.
@size = CASE WHEN starts_with($1, repeat('0', 57)) THEN ('0x' || ($1)[58:])::BIGINT END;

@utc_date = timezone('UTC', $1)::DATE;

@utc_hour = to_timestamp(epoch($1)::BIGINT // 3600 * 3600);

@is_usable = isfinite($1) AND ($1) >= 0;

@names = list_distinct(
    [trim(name) FOR name IN string_split(coalesce($1, ''), ',') IF trim(name) != '']);
