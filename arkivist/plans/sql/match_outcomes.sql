WITH {{facts}}
SELECT row_seq, path, pos, code, action, outcome, timed_out, is_new, no_output FROM outcomes
