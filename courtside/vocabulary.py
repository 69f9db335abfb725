"""Terms and labels used on game pages, and the statistics they map to."""

QUARTERS = ("1Q", "2Q", "3Q", "4Q")
OVERTIME = "OT"
PERIODS = (*QUARTERS, OVERTIME)
TOTAL = "TOTAL"

BOXSCORE_TAB = "boxscore"
COMMENTARY_TAB = "commentary"

GAMES_PER_SEASON = 270
ROSTER_SIZE = 12
LINEUP_SIZE = 5
QUARTER_SECONDS = 600
GAME_SECONDS = 2400

# Commentary action keywords by flag name, in event-log order. 시도 means "attempt" but marks a miss.
ACTION_WORDS = {
    "fg2_missed": "2점슛시도",
    "fg2_made": "2점슛성공",
    "fg3_missed": "3점슛시도",
    "fg3_made": "3점슛성공",
    "ft_missed": "자유투시도",
    "ft_made": "자유투성공",
    "off_rebounds": "공격리바운드",
    "def_rebounds": "수비리바운드",
    "assists": "어시스트",
    "steals": "스틸",
    "blocks": "블록",
    "dunk_made": "덩크슛성공",
    "turnovers": "턴오버",
    "good_defense": "굿디펜스",
    "fouls": "파울",
    "other_foul": "기타파울",
}
FLAGS = tuple(ACTION_WORDS)

# Other commentary keywords: a substitution and its directions, a shooting foul, a fifth-foul marker.
SUBSTITUTION = "교체"
SUB_IN = "IN"
SUB_OUT = "OUT"
SHOOTING_FOUL = "파울자유투"
FOULED_OUT = "5반칙"

# Non-player values that appear in the player name field: "team" and "bench".
NON_PLAYER_NAMES = ("팀", "벤치")

# Spreadsheet headers of the 22 event-log columns, in sheet order.
LOG_HEADERS = {
    "period": "쿼터",
    "team": "팀",
    "clock": "시간",
    "player": "선수",
    **ACTION_WORDS,
    "sub": "교체",
    "other": "기타",
}
PLACEHOLDER = "-"

# Spreadsheet headers of the player report, in sheet order; the team report uses the subset that applies to teams.
REPORT_HEADERS = {
    "scope": "쿼터",
    "team": "팀",
    "player": "선수",
    "time_played": "시간",
    "points": "득점",
    "fg2_label": "2점슛성공률",
    "fg3_label": "3점슛성공률",
    "fg_label": "필드골성공률",
    "ft_label": "자유투성공률",
    "assists": "어시스트",
    "rebounds": "리바운드",
    "dunks": "덩크",
    "steals": "스틸",
    "blocks": "블록",
    "fouls": "파울",
    "good_defense": "굿디펜스",
    "turnovers": "턴오버",
    "plus_minus": "득점마진",
}
TOTAL_LABEL = "합계"

# Each measure is a weighted sum of flags. A dunk also counts as a made two-pointer.
MEASURES = {
    "points": {"fg2_made": 2, "dunk_made": 2, "fg3_made": 3, "ft_made": 1},
    "fg2_missed": {"fg2_missed": 1},
    "fg2_made": {"fg2_made": 1, "dunk_made": 1},
    "fg3_missed": {"fg3_missed": 1},
    "fg3_made": {"fg3_made": 1},
    "fg_missed": {"fg2_missed": 1, "fg3_missed": 1},
    "fg_made": {"fg2_made": 1, "dunk_made": 1, "fg3_made": 1},
    "ft_missed": {"ft_missed": 1},
    "ft_made": {"ft_made": 1},
    "assists": {"assists": 1},
    "rebounds": {"off_rebounds": 1, "def_rebounds": 1},
    "dunks": {"dunk_made": 1},
    "steals": {"steals": 1},
    "blocks": {"blocks": 1},
    "fouls": {"fouls": 1},
    "good_defense": {"good_defense": 1},
    "turnovers": {"turnovers": 1},
}

# Box scores: flattened roster and stat headers, starter and did-not-play markers, and the footer label.
ROSTER_HEADERS = {"starting": "No", "jersey_no": "No No.1", "player": "Name"}
STAT_HEADERS = (
    "MIN",
    "PTS",
    "2P M",
    "2P A",
    "3P M",
    "3P A",
    "FT M",
    "FT A",
    "REB OFF",
    "REB DEF",
    "REB TOT",
    "AST",
    "TO",
    "STL",
    "BLK",
    "PF",
    "DK",
    "GD",
    "FB",
)
STARTER_MARK = "*"
DID_NOT_PLAY = "DNP"
FOOTER_LABEL = "합계"

# The page's "No" header spans the starter and jersey number columns; exported sheets rename them.
EXPORT_HEADERS = {"No": "Starting", "No No.1": "No"}

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
