SELECT seq, symbol, ts, open_px, high_px, low_px, close_px,
    IF(low_px <= 0, ['low_not_positive'], [])
    || IF(high_px < low_px, ['high_below_low'], [])
    || IF(high_px < open_px, ['high_below_open'], [])
    || IF(high_px < close_px, ['high_below_close'], [])
    || IF(low_px > open_px, ['low_above_open'], [])
    || IF(low_px > close_px, ['low_above_close'], []) AS broken_rules
FROM spot_bars
WHERE len(broken_rules) > 0
